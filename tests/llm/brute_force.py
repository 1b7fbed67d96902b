"""Pure Python reference implementations of the exact operators. They share no code with the library."""

import hashlib
import math
import re
from collections import Counter, defaultdict

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _word_ngrams(words: list[str], size: int) -> list[tuple]:
    return (
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        if size
        else []
    )


def compute_overlap(
    docs: list[tuple], items: list[tuple], window: int = 10, coverage: float = 1.0
) -> list[tuple]:
    """Return each document's n-gram overlap with the benchmark as ``(doc_id, n_words, n_hit, item_ids)``."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for ngram in _word_ngrams(words, min(window, math.ceil(coverage * len(words)))):
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(_word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )
    return rows


def find_nearest_neighbors(embeddings: list[tuple], is_query, k: int) -> list[tuple]:
    """Return each query's top ``k`` neighbors by quantized dot product as ``(query_id, rank, vec_id, score)``."""
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows = []
    for query_id, query in vectors:
        if is_query(query_id):
            scored = sorted(
                (-sum(a * b for a, b in zip(query, other)), n)
                for n, other in vectors
                if n != query_id
            )
            rows += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scored[:k], 1)
            ]
    return rows


def compute_conversation_digests(turns: list[tuple]) -> list[tuple]:
    """Return ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256)`` for each conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append(
            (math.inf if turn is None else turn, role or "", text or "")
        )
    rows = []
    for conv_id, conv_turns in turns_by_conv.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        rows.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return rows


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each span of unobfuscated PII."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(float(part) <= 255 for part in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def find_near_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    Computes exact Jaccard similarity for every pair of documents that share a shingle.
    """
    inverted_index = defaultdict(list)
    sizes = []
    parent = list(range(len(docs)))

    def find_root(idx: int) -> int:
        while parent[idx] != idx:
            idx = parent[idx]
        return idx

    for idx, (doc_id, text) in enumerate(docs):
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))
        shingles = set(_word_ngrams(words, min(5, len(words))))
        sizes.append(len(shingles))
        overlap_counts = Counter()
        for shingle in shingles if doc_id is not None else ():
            overlap_counts.update(inverted_index[shingle])
            inverted_index[shingle].append(idx)
        for other_idx, n_shared in overlap_counts.items():
            if 100 * n_shared >= 75 * (sizes[idx] + sizes[other_idx] - n_shared):
                low, high = sorted(
                    (find_root(idx), find_root(other_idx)),
                    key=lambda root: docs[root][0],
                )
                parent[high] = low
    root_ids = [docs[find_root(idx)][0] for idx in range(len(docs))]
    return [
        (doc_id, size, root_id, doc_id == root_id)
        for (doc_id, _), size, root_id in zip(docs, sizes, root_ids)
    ]


def deduplicate_lines(docs: list[tuple]) -> list[tuple]:
    """Deduplicate lines across documents and return ``(doc_id, n_lines, n_dropped, text)`` for each document."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    min_doc_ids = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                min_doc_ids[normalize(line)] = min(
                    doc_id, min_doc_ids.get(normalize(line), doc_id)
                )
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or min_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return rows


def archive_records(pages: list[tuple]) -> list[tuple]:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per page. Page ids must be unique."""
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    latest_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads)
        if len(payload) >= 1000
    }
    return [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if latest_ids.get(payload, page_id) == page_id
            else ("revisit", latest_ids[payload])
        )
        for page_id, payload in payloads
    ]
