"""Brute-force reference implementations of the exact corpus operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, width: int = 3) -> int:
    words = split_words((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [
        " ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_min_ids(
    ids: Sequence[int], edges: Iterable[Sequence[int]]
) -> list[int]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    labels: dict[int, int] = {}
    for start in np.argsort(ids).tolist():
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = ids[start]
                frontier.extend(neighbours[node])
    return [labels[node] for node in range(len(ids))]


def hamming_components(
    ids: Sequence[int], fingerprints: Sequence[int], max_distance: int
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return find_component_min_ids(ids, np.argwhere(adjacency).tolist())


def drop_common_lines(
    texts: Mapping[int, str | None],
) -> dict[int, tuple[int, int, str]]:
    """Deduplicate common lines and return (line count, dropped count, cleaned text) per ID."""
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    docs_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            docs_by_line[line.strip(WHITE_SPACE).translate(LOWER)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in docs_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    result = {}
    for doc_id, lines in lines_by_doc.items():
        keys = [line.strip(WHITE_SPACE).translate(LOWER) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if canonical_ids.get(key, doc_id) == doc_id
        ]
        result[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return result


def allocate_by_highest_quotient(weights: Sequence[float], total: int) -> list[int]:
    counts = [0] * len(weights)
    for _ in range(total):
        counts[
            max(
                range(len(weights)),
                key=lambda i: (weights[i] / (2 * counts[i] + 1), -i),
            )
        ] += 1
    return counts


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Split 150% of the total by weights 3, 1, 2, capping sources at 2x and redistributing excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    targets: dict[str | None, float] = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= {name: 2.0 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    return targets


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        reversed_digits = enumerate(reversed(extract_digits(value)))
        return (
            sum(sum(divmod(d * (1 + index % 2), 10)) for index, d in reversed_digits)
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
