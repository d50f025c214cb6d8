"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
import regex

from aeromart.llm import personal_data, queries
from aeromart.llm.personal_data import DisclosurePolicy
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    read_sample_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_PRIORITY = [*PATTERNS, "generalised", "removed"]
FILLER_TEXT = "and so on " * 20
EDGE_CASE_PII_TEXTS = [
    "😀 é a@b.example+c@d.example.@e.example x@y",
    "192.0.2.1.5 0192.000.2.255 192.0.2.256 1.2.3 9.192.0.2.1.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111  1111 1111 1111",
    "+1 (555) 010-9999) +1555 ++378282246310005 +1 555 010 9999 12345",
    "192.0.2.1@192.0.2.1",
    "😀\n" * 250 + "Quillon 192.0.2.7 Zembla" + " \U0001d518" * 200,
]


def _is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def _entities(text):
    matches = [
        (kind, m) for kind in PATTERNS for m in regex.finditer(PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])
    ]


def _brute_force_spans(texts, policy=DisclosurePolicy()):
    """Yield the expected PII spans of each text as a sorted list of (kind, start, end)."""
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    texts_by_pair = defaultdict(list)
    parsed = []
    for text in texts:
        masked, entities = list(text), set()
        for kind, start, end in (spans := _entities(text)):
            masked[start:end], value = " " * (end - start), text[start:end].lower()
            entities.add(
                (
                    kind,
                    re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value,
                )
            )
        words = [
            (m[0].lower(), *m.span())
            for m in regex.finditer(r"[\pL\pM]+", "".join(masked))
        ]
        term_doc_freq.update(terms := set(regex.findall(r"[\pL\pM]+", text.lower())))
        entity_doc_freq.update(entities)
        for pair in product(entities, terms):
            texts_by_pair[pair].append(text)
        parsed.append((spans, entities, words))
    for spans, entities, words in parsed:
        for word, start, end in words:
            smoothed_freq = term_doc_freq[word] + policy.smoothing
            disclosure_scores = [
                1
                + math.log(len(pair_texts) / smoothed_freq)
                / math.log(len(texts) / entity_doc_freq[entity])
                for entity in entities
                if len(set(pair_texts := texts_by_pair[entity, word]))
                >= policy.min_texts
            ]
            if (
                max_score := max(disclosure_scores, default=0)
            ) >= policy.generalise_from:
                spans.append(
                    (SPAN_PRIORITY[4 + (max_score >= policy.remove_from)], start, end)
                )
        yield sorted(spans, key=lambda span: (span[1], SPAN_PRIORITY.index(span[0])))


def test_spans_match_brute_force_on_edge_case_and_random_texts(spark, capsys):
    rng = random.Random(0)
    fragments = [*"0159..-+ (@aé", "255", "4111", "11111111"]
    texts = EDGE_CASE_PII_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ]
    rows = [
        *enumerate(texts),
        (None, EDGE_CASE_PII_TEXTS[0]),
        (0, EDGE_CASE_PII_TEXTS[0]),
        (0, EDGE_CASE_PII_TEXTS[1]),
        *EDGE_CASE_ROWS,
    ]
    result = personal_data.detect_pii(make_corpus(spark, rows))
    actual = collect_sorted(
        result.filter("key = 'own'"), "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    expected = zip(
        [doc_id for doc_id, _ in rows],
        _brute_force_spans([text or "" for _, text in rows]),
    )
    assert sort_rows(
        (doc_id, list(zip(*fields))) for doc_id, *fields in actual
    ) == sort_rows(expected)
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_redacts_addresses_and_the_names_that_identify_them(spark):
    rows = [
        (n, f"Write to the clerk, {generate_text(n, 5)}") for n in range(10, 300)
    ] + [
        (1, f"Quillon {' ' * 80} Write to Quillon of Zembla: QZ@mail.example."),
        (2, "Zembla is far."),
        (3, "Write to 192.0.2.1@mail.example or +378282246310005 😀"),
        (4, None),
    ]
    documents = make_corpus(spark, rows)
    result = personal_data.sanitise(documents, broader_terms={"zembla": "a country"})
    changed = set(
        collect_sorted(result.filter("spans = 'own'"), "doc_id", "text")
    ) - set(rows)
    assert result.columns == documents.columns and result.count() == len(rows)
    assert changed == {
        (1, f"[TERM] {' ' * 80} Write to [TERM] of a country: [EMAIL]."),
        (3, "Write to [EMAIL] [TERM] [PHONE] 😀"),
    }


def _sanitise_texts(spark, texts, policy=DisclosurePolicy()):
    """Sanitise ``texts`` within a corpus where only the words of ``FILLER_TEXT`` are common."""
    documents = make_corpus(spark, enumerate([*texts, *[FILLER_TEXT] * 300]))
    result = personal_data.sanitise(documents, policy)
    return [text for _, text in collect_sorted(result, "doc_id", "text")][: len(texts)]


def test_name_is_masked_at_any_distance_and_removed_on_frequent_cooccurrence(spark):
    texts = [f"Quillon {FILLER_TEXT} qz@mail.example {n}" for n in range(9)]
    assert _sanitise_texts(spark, [f"Zembla {FILLER_TEXT * 50} 192.0.2.1", *texts]) == [
        f"[TERM] {FILLER_TEXT * 50} [IP]",
        *[f" {FILLER_TEXT} [EMAIL] {n}" for n in range(9)],
    ]


def test_duplicates_count_towards_disclosure_score_but_not_min_texts(spark):
    texts = ["Quillon qz@mail.example", *[f"Quillon {FILLER_TEXT} qz@mail.example"] * 9]
    texts += ["Zembla zembla@mail.example", *["zembla@mail.example"] * 9]
    expected = [
        " [EMAIL]",
        *[f" {FILLER_TEXT} [EMAIL]"] * 9,
        " [EMAIL]",
        *["[EMAIL]"] * 9,
    ]
    assert _sanitise_texts(spark, texts) == expected
    assert (
        _sanitise_texts(spark, texts, DisclosurePolicy(min_texts=3))[0]
        == "Quillon [EMAIL]"
    )


@pytest.mark.parametrize(
    "policy", [DisclosurePolicy(), DisclosurePolicy(0.6, 0.8, smoothing=0, min_texts=2)]
)
def test_spans_match_brute_force_with_skewed_addresses(spark, monkeypatch, policy):
    monkeypatch.setattr(personal_data, "_PAIRS_PER_TASK", 7)
    monkeypatch.setattr(personal_data, "_COPIES_PER_TASK", 1)
    rng = random.Random(0)
    addresses = [
        f"192.0.2.{n} " * (n < 40) for n in range(60) for _ in range(1 + 20 // (n + 1))
    ]
    texts = [
        f"{generate_text(n, 40)} {''.join(rng.choices(addresses, k=2))}"
        for n in range(200)
    ]
    texts += rng.choices(texts, k=40)
    result = personal_data.detect_pii(make_corpus(spark, enumerate(texts)), policy)
    actual = collect_sorted(result, "doc_id", "spans.kind", "spans.start", "spans.end")
    assert [list(zip(*fields)) for _, *fields in actual] == list(
        _brute_force_spans(texts, policy)
    )


def test_near_duplicate_directories_do_not_cross_join_names_and_addresses(spark):
    names = ["q" + "".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    addresses = "".join(f"{n}@mail.example;" for n in range(len(names)))
    directories = [f"{n} {','.join(names)} {FILLER_TEXT} {addresses}" for n in (1, 2)]
    redacted = (
        f"{','.join(['[TERM]'] * len(names))} {FILLER_TEXT} {'[EMAIL];' * len(names)}"
    )
    assert _sanitise_texts(spark, directories) == [f"1 {redacted}", f"2 {redacted}"]


def test_directory_entries_repeated_individually_generate_one_pair_each(
    spark, monkeypatch
):
    def record_pair_count(scorer):
        pair_counts.append((pairs_df := original_method(scorer)).count())
        return pairs_df

    pair_counts = []
    original_method = personal_data._DisclosureScorer._meetings
    monkeypatch.setattr(personal_data._DisclosureScorer, "_meetings", record_pair_count)
    names = [
        "q" + "".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)
    ]
    entries = [f"{name} 10.0.{n // 100}.{n % 100};" for n, name in enumerate(names)]
    directory, *entry_texts = _sanitise_texts(spark, ["".join(entries), *entries])
    assert (directory, set(entry_texts), pair_counts) == (
        " [IP];" * 8_000,
        {" [IP];"},
        [8_000],
    )


def test_long_character_runs_and_many_entities_avoid_quadratic_time(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 200_000,
        "192.0.2.1, " * 20_000,
    ]
    result = personal_data.sanitise(
        make_corpus(spark, enumerate(texts)), DisclosurePolicy(min_texts=2)
    )
    expected = [*texts[:2], "[EMAIL].", "[IP], " * 20_000]
    assert collect_sorted(result, "doc_id", "text") == list(enumerate(expected))


def test_term_repeated_throughout_long_address_list_is_scored_once(spark):
    listing = "".join(f"Quillon u{n}@mail.example;" for n in range(30_000))
    documents = make_corpus(spark, [(1, listing), (2, generate_text(2))])
    result = personal_data.sanitise(documents, DisclosurePolicy(smoothing=0))
    assert collect_sorted(result, "doc_id", "text") == [
        (1, " [EMAIL];" * 30_000),
        (2, generate_text(2)),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert personal_data.sanitise(make_corpus(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_report_row(doc_id, spans):
        entity_spans = [span for span in spans if span[0] in PATTERNS]
        counts = [sum(span[0] == kind for span in entity_spans) for kind in PATTERNS]
        return (
            doc_id,
            *counts,
            sha256(format_spans(entity_spans).encode()).hexdigest(),
            format_spans(spans),
        )

    ids, texts = zip(*read_sample_rows(sample))
    expected = sort_rows(map(build_report_row, ids, _brute_force_spans(texts)))
    assert collect_sorted(queries.personal_data_spans(spark, str(sample))) == expected
