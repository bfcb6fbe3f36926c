"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return frozenset(ngrams(tokens, min(width, len(tokens))) if tokens else [])


def find_similar_pairs(
    sets: list[frozenset], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield (later, earlier) index pairs of overlapping sets that meet the Jaccard threshold."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    inverted_index = defaultdict(list)
    for later, elements in enumerate(sets):
        for earlier, overlap in Counter(
            i for element in elements for i in inverted_index[element]
        ).items():
            if denominator * overlap >= numerator * (
                len(elements) + len(sets[earlier]) - overlap
            ):
                yield later, earlier
        for element in elements:
            inverted_index[element].append(later)


def duplicate_groups(
    docs: list[tuple], threshold: float = 0.75, width: int = 5
) -> dict:
    """Map each unique ID to its shingle count and the smallest ID in its connected component."""
    docs = sorted(docs)
    shingle_sets = [shingles(text, width) for _, text in docs]
    parent = list(range(len(docs)))

    def find_root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for pair in find_similar_pairs(shingle_sets, threshold):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return {
        doc[0]: (len(shingle_sets[i]), docs[find_root(i)][0])
        for i, doc in enumerate(docs)
    }


def removed_lines(docs: list[tuple], threshold: float = 0.75) -> dict[int, list[int]]:
    lines = [
        (doc_id, line_no, shingles(line, 1))
        for doc_id, text in sorted(docs)
        for line_no, line in enumerate((text or "").split("\n"))
    ]
    removed = {doc_id: [] for doc_id, _ in docs}
    for duplicate_index in sorted(
        {i for i, _ in find_similar_pairs([line[2] for line in lines], threshold)}
    ):
        removed[lines[duplicate_index][0]].append(lines[duplicate_index][1])
    return removed


def max_window_similarity(text: str | None, item: str | None, width: int = 5) -> float:
    """Return the maximum weighted Jaccard similarity between an item and any window of its size."""
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if not item_tokens:
        return 0.0

    def compute_ngram_weights(window: Iterable[str]) -> Counter:
        counts = Counter(ngrams(list(window), min(width, len(item_tokens))))
        return Counter(
            {ngram: n * len("".join(ngram).encode()) for ngram, n in counts.items()}
        )

    item_weights = compute_ngram_weights(item_tokens)
    window_weights = map(
        compute_ngram_weights, ngrams(text_tokens, len(item_tokens)) or [text_tokens]
    )
    return max(
        (weights & item_weights).total() / (weights | item_weights).total()
        for weights in window_weights
    )


def quality_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(tokens, 8)
    ngram_counts = Counter(windows)
    repeated = {
        i + offset
        for i, ngram in enumerate(windows)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def _find_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match: re.Match) -> bool:
        digits = extract_digits(match)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    def is_valid_ipv4(match: re.Match) -> bool:
        return all(int(octet) <= 255 for octet in match[0].split("."))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, rules)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, rules)


def compute_mix_targets(
    sizes: dict, weights: dict, fraction: float = 1.0, max_copies: int = 3
) -> dict:
    """Allocate target sizes by weight, redistributing the excess until no source exceeds its cap."""
    targets = {}
    remaining = fraction * sum(sizes.values())
    while unallocated := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = remaining / sum(weights[source] for source in unallocated)
        over_cap = [
            source
            for source in unallocated
            if scale * weights[source] > max_copies * sizes[source]
        ]
        for source in over_cap or unallocated:
            targets[source] = min(scale * weights[source], max_copies * sizes[source])
            remaining -= targets[source]
    return dict.fromkeys(sizes, 0.0) | targets
