"""Check both classifiers against pure-Python references. Toxic and spam texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import regex
import xxhash

from aeromart.llm import quality, queries, toxicity
from tests.building import collect_sorted
from tests.llm.corpora import make_corpus, labels, generate_text


def _score_with_flipped_labels(spark, data_dir, query, label_col, rows, is_held_out):
    """Write the input tables with every held-out label flipped and return the query's scores."""
    make_corpus(spark, [row[:2] for row in rows]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_rows = [(n, 1 - label if is_held_out(n) else label) for n, _, label in rows]
    labels(spark, label_col, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return [
        score
        for _, score in collect_sorted(query(spark, str(data_dir)), "doc_id", "score")
    ]


def _train_with_parameter_mixing(examples, weights, sgd_step, passes, epochs):
    """On each pass, run SGD on eight shards in example hash order and average their weights."""

    def get_shard_key(example):
        text = example[0].encode()
        label = example[1].to_bytes(4, "little")
        digest = xxhash.xxh64_digest(label, seed=xxhash.xxh64_intdigest(text, seed=42))
        hash_value = int.from_bytes(digest, "big", signed=True)
        return hash_value % 8, hash_value

    shards = [
        list(group)
        for _, group in groupby(
            sorted(examples, key=get_shard_key), lambda e: get_shard_key(e)[0]
        )
    ]
    for _ in range(passes):
        shard_weights = [weights.copy() for _ in shards]
        for local_weights, shard in zip(shard_weights, shards):
            for example in shard * epochs:
                sgd_step(local_weights, *example)
        weights = sum(shard_weights) / len(shard_weights)
    return weights


def _ngrams(text):
    normalized = " " + "".join(
        f"{word} " for word in regex.findall(r"[\pL\pN]+", text.lower())
    )
    buckets = set()
    for start in range(len(normalized)):
        hash_value = 0
        for length, character in enumerate(normalized[start : start + 6], start=1):
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            buckets |= {hash_value >> 10} if length >= 3 else set()
    return buckets


def _ratios(examples):
    counts = [
        Counter(g for text, y in examples if y == k for g in _ngrams(text))
        for k in (0, 1)
    ]
    totals = [count.total() for count in counts]
    for ngram in counts[1]:
        observed = [count[ngram] for count in counts]
        clean, toxic = scaled = [
            n * sum(totals) / total for n, total in zip(observed, totals)
        ]
        g_statistic = 2 * sum(
            n * math.log(s / sum(observed)) for n, s in zip(observed, scaled) if n
        )
        if g_statistic > toxicity.MIN_EVIDENCE:
            log_ratio = math.log(
                (toxic + toxicity.SMOOTHING) / (clean + toxicity.SMOOTHING)
            )
            if (
                shrunk_ratio := log_ratio * (1 - toxicity.MIN_EVIDENCE / g_statistic)
            ) > toxicity.MIN_LOG_RATIO:
                yield ngram, shrunk_ratio


def test_toxicity_scores_match_reference_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 4 == 2

    def vectorize(text):
        ngrams = _ngrams(text)
        values = np.array([ratio * (ngram in ngrams) for ngram, ratio in ratios])
        return values / (1 + values @ values) ** 0.25

    def score(weights, text):
        return 1 / (1 + math.exp(-weights[:-1] @ vectors[text] - weights[-1]))

    def sgd_step(weights, text, label):
        error = score(weights, text) - label
        values = vectors[text]
        weights[:-1] -= toxicity.LEARNING_RATE * error * values / (1 + values @ values)
        weights[-1] -= toxicity.BIAS_LEARNING_RATE * error

    rows = [
        (n, generate_text(n, 12) + " You Grubwort!" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(80)
    ]
    examples = [(text, label) for n, text, label in rows if not is_held_out(n)]
    ratios = list(_ratios(examples))
    vectors = {text: vectorize(text) for _, text, _ in rows}
    weights = _train_with_parameter_mixing(
        examples, np.zeros(len(ratios) + 1), sgd_step, passes=8, epochs=3
    )
    actual = _score_with_flipped_labels(
        spark, tmp_path, queries.toxicity_scores, "toxic", rows, is_held_out
    )
    assert ratios and actual == pytest.approx(
        [score(weights, row[1]) for row in rows], abs=1e-4
    )


def test_quality_scores_match_pairwise_reference_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 5 == 0

    def score(parameters, text):
        indices, values = vectors[text]
        weighted = parameters[indices] * values[:, None]
        interactions = np.triu(weighted[:, 1:] @ weighted[:, 1:].T, 1)
        return 1 / (1 + math.exp(-weighted[:, 0].sum() - interactions.sum()))

    def sgd_step(parameters, text, label):
        error, (indices, values) = score(parameters, text) - label, vectors[text]
        factors = parameters[indices, 1:]
        cross_terms = np.outer(values, values) - np.diag(values**2)
        factor_updates = quality.FACTOR_LEARNING_RATE * error * cross_terms @ factors
        parameters[indices, 1:] -= factor_updates + quality.FACTOR_DECAY * factors
        parameters[indices, 0] -= quality.LEARNING_RATE * error * values

    rows = [
        (n, generate_text(n, 30) if n % 3 else "### BUY " * (n + 1), int(n % 3 > 0))
        for n in range(40)
    ]
    examples = [(text, label) for n, text, label in rows if not is_held_out(n)]
    vectors = {text: quality.features(text) for _, text, _ in rows}
    initial = quality.train(
        make_corpus(spark, []), labels(spark, "quality", []), passes=0
    ).parameters
    fitted = _train_with_parameter_mixing(
        examples, initial.astype(float), sgd_step, passes=4, epochs=2
    )
    actual = _score_with_flipped_labels(
        spark, tmp_path, queries.quality_scores, "quality", rows, is_held_out
    )
    assert actual == pytest.approx(
        [score(fitted, text) for _, text, _ in rows], abs=1e-3
    )
