"""Detection and removal of test set contamination in training documents, using a generalised suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case,
whitespace and punctuation. Each test item is split into sliding windows (n-grams) of ``window_size`` words; a shorter
item forms a single window. A word in a document is a hit if it falls within any occurrence of a window.

A large test set needs many automata. To avoid one corpus scan per automaton, they share prefilters of window hashes:
one pass per prefilter selects the documents that may contain a window, and each automaton scans only its candidates.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project, union_by_name
from vulnsift.functions.sql import literal, struct
from vulnsift.llm.columns import (
    ROW_KEY,
    join_findings,
    unique_column_name,
    materialize_for_join,
    keyed_texts,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from vulnsift.llm.spans import replace_spans
from vulnsift.llm.tasks.automaton import ItemMatcher
from vulnsift.llm.tasks.sieve import AUTOMATA_PER_SIEVE, WindowPrefilter
from vulnsift.session import checkpoint

_SPANS = "ARRAY<STRUCT<start INT, end INT, first_word INT, end_word INT>>"
_SCAN = f"n_words BIGINT, longest_match BIGINT, spans {_SPANS}, item_ids ARRAY<STRING>, rejoins BOOLEAN"


class Automaton(NamedTuple):
    """The matcher for one shard of test items, its shared prefilter (``sieve``) and its bit in the prefilter's mask.

    ``sieve`` is None when there is only one automaton.
    """

    matcher: Broadcast
    sieve: Broadcast | None
    bit: int


def build_automata(
    items: DataFrame,
    window_size: int = 10,
    item_coverage: float = 1.0,
    bytes_per_automaton: int = 1 << 20,
) -> list[Automaton]:
    """Build and broadcast automata that index the test items ``(item_id, text)``.

    Items without words never match. Items with the same ID count as one. An item with a null ID still produces hits,
    but no ID is reported for them.

    Args:
        window_size: Number of consecutive matching words that counts as a hit.
        item_coverage: A shorter match also counts as a hit if it covers this fraction of an item.
        bytes_per_automaton: Approximate amount of item text per broadcast automaton, which uses about 100 times
            that in memory. Larger inputs are sharded across automata, and each group of `AUTOMATA_PER_SIEVE`
            costs one more pass over the documents. This setting does not affect results.
    """
    if window_size < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be positive, and item_coverage above 0 and at most 1"
        )
    texts_df = (
        project(items, item_id="string(item_id)", text="make_valid_utf8(text)")
        .filter("text != ''")
        .distinct()
    )
    n_bytes = (
        project(texts_df, n_bytes="sum(octet_length(concat_ws(' ', item_id, text)))")
        .first()
        .n_bytes
    )
    n_shards = math.ceil((n_bytes or 1) / bytes_per_automaton)

    spark, automata = items.sparkSession, []
    sharded_df = extend(texts_df, part=f"pmod(xxhash64(item_id, text), {n_shards})")
    for shard_ids in batched(range(n_shards), AUTOMATA_PER_SIEVE):
        arrow_table = sharded_df.filter(
            f"part BETWEEN {shard_ids[0]} AND {shard_ids[-1]}"
        ).toArrow()
        matchers, shard_texts = [], []
        for shard_id in shard_ids:
            shard = arrow_table.filter(arrow_table["part"].to_numpy() == shard_id)
            shard_texts.append(shard["text"].combine_chunks())
            matchers.append(
                broadcast_model(
                    spark,
                    ItemMatcher(
                        shard["item_id"].to_pylist(),
                        shard_texts[-1],
                        window_size,
                        item_coverage,
                    ),
                )
            )
        prefilter = (
            broadcast_model(
                spark, WindowPrefilter(shard_texts, window_size, item_coverage)
            )
            if n_shards > 1
            else None
        )
        automata += (
            Automaton(matcher, prefilter, bit) for bit, matcher in enumerate(matchers)
        )
    return automata


def _scan(matcher: Broadcast, prior_spans: str = f"CAST(NULL AS {_SPANS})") -> Column:
    return map_texts(
        lambda *arrays: matcher.value.scan(*arrays), _SCAN, F.expr(prior_spans)
    )


def _prefilter_candidates(docs: DataFrame, prefilter: Broadcast) -> DataFrame:
    """Checkpoint the keyed texts that match the prefilter, with a ``mask`` of the automata that must scan each one."""
    mask = map_texts(lambda texts: prefilter.value.scan(texts), "mask BIGINT")
    # Few rows pass the filter. Rebalance so that each automaton does not launch one task per corpus partition.
    return checkpoint(
        with_struct_fields(keyed_texts(docs), mask)
        .filter("mask != 0")
        .hint("rebalance", *ROW_KEY)
    )


def _scan_candidates(
    docs: DataFrame, automata: Sequence[Automaton]
) -> Iterator[DataFrame]:
    """Yield each automaton's checkpointed scan results, keeping only documents with hits."""
    for prefilter, group in groupby(automata, lambda automaton: automaton.sieve):
        candidates_df = _prefilter_candidates(docs, prefilter)
        for matcher, _, bit in group:
            scanned_df = with_struct_fields(
                candidates_df.filter(f"getbit(mask, {bit}) = 1"), _scan(matcher)
            )
            yield checkpoint(scanned_df.filter("size(spans) > 0").drop("text", "mask"))


def _with_hits(docs: DataFrame, automata: Sequence[Automaton], name: str) -> DataFrame:
    """Add all automata's hits as the struct column ``name``. The last automaton merges the others' checkpointed hits."""
    *prior_automata, last_automaton = automata
    prior_col = unique_column_name(docs, "earlier")
    if prior_automata:
        prior_hits_df = aggregate(
            union_by_name(_scan_candidates(docs, prior_automata)),
            *ROW_KEY,
            longest_match="max(longest_match)",
            spans="flatten(collect_set(spans))",
            item_ids="flatten(collect_set(item_ids))",
        )
        docs = join_findings(
            docs,
            materialize_for_join(
                prior_hits_df, "64 * (1 + size(spans) + size(item_ids))"
            ),
            prior_col,
        )
    else:
        docs = docs.withColumn(prior_col, F.expr(f"CAST(NULL AS STRUCT<{_SCAN}>)"))

    hits = struct(
        n_words=f"{name}.n_words",
        n_hit=f"aggregate({name}.spans, 0L, (total, span) -> total + span.end_word - span.first_word)",
        longest_match=f"greatest({name}.longest_match, {prior_col}.longest_match)",
        spans=f"{name}.spans",
        item_ids=f"sort_array(array_union({name}.item_ids, coalesce({prior_col}.item_ids, array())))",
        rejoins=f"{name}.rejoins",
    )
    return (
        docs.withColumn(name, _scan(last_automaton.matcher, f"{prior_col}.spans"))
        .withColumn(name, F.expr(hits))
        .drop(prior_col)
    )


def find_contamination(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Add columns describing each document's overlap with the test items. A single automaton requires no shuffle.

    The columns are ``n_words``, ``n_hit``, ``longest_match`` (word length of the longest match containing a window),
    ``spans`` (hit offsets in code points and words) and ``item_ids`` (items with a matching window, sorted as strings).
    Null or empty text has no words and no hits.
    """
    hits_col = unique_column_name(docs, "hits")
    return with_struct_fields(
        _with_hits(docs, automata, hits_col), F.col(hits_col).dropFields("rejoins")
    ).drop(hits_col)


def remove_contamination(
    docs: DataFrame, automata: Sequence[Automaton], max_coverage: float = 0.5
) -> DataFrame:
    """Remove every hit span from ``text`` so that no matching window remains. Documents without hits are unchanged.

    A document is dropped if the fraction of its words that are hits exceeds ``max_coverage``, or if removing a span
    joins the surrounding words into a new matching window.
    """
    hits_col, rescan_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("hits", "again", "cleaned")
    )
    keep_condition = f"{hits_col}.n_hit <= {literal(max_coverage)} * {hits_col}.n_words AND NOT {hits_col}.rejoins"
    cleaned_df = _with_hits(docs, automata, hits_col).filter(keep_condition)
    cleaned_df = cleaned_df.withColumn(
        cleaned_col, F.expr(replace_spans("text", f"{hits_col}.spans", "''"))
    )
    # Skip the last automaton when rescanning: it received all the spans and already checked for new matches.
    if prior_automata := automata[:-1]:
        rescan_df = cleaned_df.withColumn(
            "text", F.expr(f"IF({hits_col}.n_hit > 0, {cleaned_col}, NULL)")
        )
        cleaned_df = _with_hits(
            checkpoint(rescan_df), prior_automata, rescan_col
        ).filter(f"{rescan_col}.n_hit = 0")
    return cleaned_df.withColumn("text", F.col(cleaned_col)).drop(
        hits_col, rescan_col, cleaned_col
    )
