"""Exact, pure-Python reference implementations of the corpus operators."""

import hashlib
import itertools
import re
import unicodedata
from collections import Counter, defaultdict


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens, width=5):
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans):
    return hashlib.sha256(format_spans(spans).encode()).hexdigest()


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def personal_data(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda ip: max(map(float, ip.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(_extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (f"(?ai){assignment_pattern}", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def find_near_duplicate_clusters(docs, percent=80, width=5):
    """Return (ID, shingle count, minimum ID in cluster, neighbour count) for each (ID, text)."""
    shingle_sets = [
        shingles(words((text or "").encode().lower().decode()), width)
        for _, text in docs
    ]
    inverted_index = defaultdict(list)
    for row, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(row)
    neighbours = []
    for row, doc_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            itertools.chain.from_iterable(
                inverted_index[shingle] for shingle in doc_shingles
            )
        )
        neighbours.append(
            [
                other
                for other, n in overlaps.items()
                if other != row
                and 100 * n
                >= percent * (len(doc_shingles) + len(shingle_sets[other]) - n)
            ]
        )
    cluster_ids = {}
    for row in range(len(docs)):
        if row not in cluster_ids:
            visited, frontier = {row}, {row}
            while (
                frontier := {
                    other for member in frontier for other in neighbours[member]
                }
                - visited
            ):
                visited |= frontier
            ids = [docs[member][0] for member in visited if docs[member][0] is not None]
            cluster_ids |= dict.fromkeys(visited, min(ids, default=None))
    return [
        (doc[0], len(shingle_sets[row]), cluster_ids[row], len(neighbours[row]))
        for row, doc in enumerate(docs)
    ]


def find_contained_items(docs, items, percent=80):
    """Return the items contained in each (ID, text) document.

    Each result is a sorted list of (item ID, shared shingle count, item shingle count).
    """
    unspaced_scripts = (
        "THAI",
        "LAO",
        "MYANMAR",
        "KHMER",
        "HIRAGANA",
        "KATAKANA",
        "CJK",
    )

    def tokenise(text):
        chars, is_unspaced = [], False
        for c in (text or "").lower():
            category = unicodedata.category(c)[0]
            if category != "M":
                was_unspaced = is_unspaced
                is_unspaced = category in "LN" and unicodedata.name(c, "").startswith(
                    unspaced_scripts
                )
                chars.append(" " if is_unspaced or was_unspaced else "")
            chars.append(c if category in "LMN" else " ")
        return "".join(chars).split()

    def build_ngrams(tokens):
        return frozenset().union(*(shingles(tokens, width) for width in range(1, 6)))

    shingled_items = [
        (item_id, shingles(tokenise(text))) for item_id, text in set(items)
    ]
    return [
        sorted(
            (item_id, len(doc_ngrams & item_shingles), len(item_shingles))
            for item_id, item_shingles in shingled_items
            if item_shingles
            and 100 * len(doc_ngrams & item_shingles) >= percent * len(item_shingles)
        )
        for doc_ngrams in (build_ngrams(tokenise(text)) for _, text in docs)
    ]


def split_words_with_whitespace(line):
    boundaries = [word.start() for word in re.finditer(r"[^\x20\x09-\x0D]+", line)][1:]
    return [
        line[start:end]
        for start, end in itertools.pairwise([0, *boundaries, len(line)])
    ]


def _find_repeated_run_indices(parts, seen, min_parts, min_words, max_parts):
    """Return the indices of parts in repeated runs, checking every run of up to ``max_parts``."""
    nonblank_indices = [n for n, part in enumerate(parts) if words(part)]
    duplicate_indices = set()
    part_tokens = [tuple(words(parts[n])) for n in nonblank_indices]
    word_offsets = [0, *itertools.accumulate(map(len, part_tokens))]
    for start in range(len(part_tokens)):
        for end in range(start + 1, min(start + max_parts, len(part_tokens)) + 1):
            run = tuple(part_tokens[start:end])
            n_words = word_offsets[end] - word_offsets[start]
            if len(run) < min_parts and n_words < min_words:
                continue
            if run in seen:
                stop_index = (
                    nonblank_indices[end]
                    if end < len(part_tokens)
                    else nonblank_indices[-1] + 1
                )
                duplicate_indices.update(range(nonblank_indices[start], stop_index))
            seen.add(run)
    return duplicate_indices


def remove_repeated_runs(texts, min_lines=3, min_words=50, within_lines=True):
    """Return (deduplicated text, lines removed, characters removed) for texts in corpus order."""
    seen_lines, seen_words, results = set(), set(), []
    for text in texts:
        lines = [
            split_words_with_whitespace(line) if within_lines else [line]
            for line in text.split("\n")
        ]
        line_numbers, parts = zip(
            *((n, s) for n, line in enumerate(lines) for s in line), strict=True
        )
        duplicate_lines = _find_repeated_run_indices(
            text.split("\n"), seen_lines, min_lines, min_words, 12
        )
        duplicate_parts = _find_repeated_run_indices(
            parts, seen_words, min_words, min_words, min_words
        )
        retained_by_line = defaultdict(list)
        for index, part in enumerate(parts):
            if (
                line_numbers[index] not in duplicate_lines
                and index not in duplicate_parts
            ):
                retained_by_line[line_numbers[index]].append(part)
        deduped_text = "\n".join(map("".join, retained_by_line.values()))
        results.append(
            (
                deduped_text,
                len(lines) - len(retained_by_line),
                len(text) - len(deduped_text),
            )
        )
    return results
