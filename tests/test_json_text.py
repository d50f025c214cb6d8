from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from aeromart.functions import json_text
from tests.building import evaluate_expression

_INVALID = object()


def _parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text.removeprefix("\N{BYTE ORDER MARK}"), parse_constant=reject_constant
        )
    except ValueError:
        return _INVALID


def _make_corrupted_documents(count: int) -> list[str]:
    """Generate JSON documents, most of them deliberately corrupted by random edits."""
    rng = random.Random(0)
    valid_docs = [
        '[{"a":"x"},{"a":"y","b":[1,{}]}]',
        '[{"a":"x"},null,7,"{\\"a\\":\\"z\\"}",[{}]]',
    ]
    valid_docs += ["[]", '{"a":"x"}', '"[1]"', "null", '["\\u007b}", "", {}]']
    fragments = [
        *"[]{}\",:' \\\n0",
        "null",
        "NaN",
        ',"k":1',
        "\N{BYTE ORDER MARK}",
        "//",
        "",
    ]
    documents = []
    for _ in range(count):
        text = rng.choice(valid_docs)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        documents.append(text)
    return sorted(set(documents))


def test_matches_strict_parser_on_corrupted_documents(spark):
    documents = _make_corrupted_documents(6000)
    is_object = F.transform(
        json_text.parse_json_objects("x", ["a"]), lambda item: item.isNotNull()
    )
    parse_result = F.struct(
        json_text.is_valid_json("x"), json_text.json_list_length("x"), is_object
    )
    for document, actual in zip(
        documents, evaluate_expression(spark, "string", documents, parse_result)
    ):
        value = _parse_strict_json(document)
        expected = [value is not _INVALID, None, None]
        if isinstance(value, list):
            expected[1:] = len(value), [isinstance(item, dict) for item in value]
        assert list(actual.values()) == expected, document


def test_preserves_field_text_in_object_only_and_mixed_arrays(spark):
    objects = '{"a":17.0},{"a":" {x} "},{"a":true},{"A":1},{"a":null},{"a":1,"a":2},{"a":[1, 2]}'
    expected = ["17.0", " {x} ", "true", None, None, "2", "[1,2]"]
    field_values = json_text.parse_json_objects("x", ["a"])["a"]
    only_objects, mixed = evaluate_expression(
        spark, "string", [f"[{objects}]", f"[{objects},5]"], field_values
    )
    assert only_objects == expected
    assert mixed == [*expected, None]


def test_stringified_array_is_not_parsed_as_array(spark):
    documents = [
        '{"a":[1,"2"]}',
        '{"a":"[1,2]"}',
        '{"a":"\\u005b1]"}',
        '[{"a":[1]}]',
        None,
    ]
    field = json_text.parse_json_object("x", ["a"])["a"]
    assert evaluate_expression(spark, "string", documents, field) == [
        '[1,"2"]',
        " [1,2]",
        " [1]",
        None,
        None,
    ]
