"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate overlapping candidates (`generators`), boosted trees score them by format and context
(`features`, `boosting`), and a calibrated threshold per PII type selects the redactions (`detector`). Trees are trained
on annotated texts, which `examples` can generate from any corpus. Documents are processed with SQL expressions only.
"""

from vulnsift.llm.pii.detector import (
    Detector,
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from vulnsift.llm.pii.examples import planted_examples
from vulnsift.llm.pii.generators import KINDS

__all__ = [
    "KINDS",
    "Detector",
    "find_personal_data",
    "fit_detector",
    "planted_examples",
    "redact_personal_data",
]
