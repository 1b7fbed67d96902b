"""Operators that preprocess a text corpus for language model training.

Each module implements one operator; `queries` applies them to a directory of tables. Nothing else in the package
imports this subpackage.

Document operators require the columns ``doc_id`` and ``text``, and follow these conventions:

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Each input row produces its own result, so duplicate rows produce duplicate results. Empty input gives empty output.
* Other columns never affect a result. Operators that append columns pass existing columns through, overwriting any
  that have the same name as an appended column.
"""
