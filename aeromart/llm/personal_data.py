"""Finding personal data, and the words that give it away, in built-in functions alone.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Masking them
is not enough if a name or a place beside one identifies it. Following Sánchez and Batet,
"C-sanitized", the corpus tells how much of an entity's information a term discloses:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for an unrelated term and nears 1 for a term that never occurs without the entity.
Probabilities are shares of documents, however far apart in one the term and the entity stand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.corpus import (
    wrap_rows_with_key,
    let,
    wrap_extra_columns,
    unwrap_rows,
    to_valid_utf8,
)
from aeromart.llm.scratch import Store, stored, working_tables
from aeromart.llm.spans import find_spans, replace_spans
from aeromart.operators.skew import MAX_HOT_KEYS, heaviest, join_with_hot_key_broadcast

GENERALISED, REMOVED = "generalised", "removed"
_SPAN_TYPE = "struct<start:int,rank:int,end:int,kind:string,value:string>"
_SPAN_ARRAY_TYPE = f"array<{_SPAN_TYPE}>"
_TERM_PATTERN = r"[\p{L}\p{M}]++"
# What one task takes on of a single text: pairs of a term and an entity, or copies.
_PAIRS_PER_TASK = 1_000_000
_COPIES_PER_TASK = 10_000
_TERM_ENTITY_KEY = ["term", "entity"]
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term gives an entity away.

    The two co-occur in every document that holds both, and must do so in ``min_texts`` different
    texts. Most entities occur once, and a rare name beside one does identify it, so one text is
    enough by default. Ask for more to spare harmless rare words.

    ``smoothing`` tempers pairs that rest on few documents: every term counts as if that many more
    documents held it without the entity. A one-off word is then generalised rather than removed.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    smoothing: float = 1.0
    min_texts: int = 1


@dataclass(frozen=True)
class _EntityRecognizer:
    pattern: str
    is_possible: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weighted(digit: Column, place: Column) -> Column:
            product = digit.cast("int") * (place % 2 + 1)
            return F.when(product > 9, product - 9).otherwise(product)

        from_the_right = F.transform(F.split(F.reverse(digits), ""), weighted)
        total = F.aggregate(
            from_the_right, F.lit(0), lambda so_far, more: so_far + more
        )
        return F.length(digits).between(14, 19) & (total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


# The look-behinds and possessive repeats change no match. They keep long runs of letters or digits
# from taking quadratic time or exhausting the stack.
ENTITY_RECOGNIZERS = {
    "email": _EntityRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    "ip": _EntityRecognizer(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"\.[0-9]"),
        lambda value: value.rlike(rf"\A(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"),
    ),
    "card": _EntityRecognizer(
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: text.rlike("[0-9]"),
        _is_valid_card_number,
    ),
    "phone": _EntityRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


def extract_entity_spans(text: Column) -> Column:
    """The valid matches of each kind, leftmost and not overlapping, by start and then by kind."""

    def of_kind(rank: int, name: str, kind: _EntityRecognizer) -> Column:
        valid = F.filter(
            find_spans(text, kind.pattern), lambda match: kind.is_valid(match["value"])
        )
        spans = F.transform(valid, lambda match: _make_span(match, F.lit(name), rank))
        return F.when(kind.is_possible(text), spans).otherwise(
            F.array().cast(_SPAN_ARRAY_TYPE)
        )

    return F.sort_array(
        F.concat(
            *[of_kind(i, *item) for i, item in enumerate(ENTITY_RECOGNIZERS.items())]
        )
    )


def detect_pii(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``value`` of all that should be hidden.

    Beside the entities, these are the terms that disclose an entity of the same document, anywhere
    in it, as ``generalised`` or ``removed``. A document without entities has no spans, like a null
    or empty text. Offsets count code points. Spans are ordered by start and then by kind, and those
    of different kinds may overlap.

    All rows count towards the statistics, repeated ones and null ids included, and each gets a
    result. Texts of any length are read whole, and an empty corpus gives no rows. Documents without
    entities are never shuffled.
    """
    rows = wrap_rows_with_key(documents)
    text = to_valid_utf8("row.text")
    flagged = rows.filter(_has_entity(text)).withColumn(
        "spans", extract_entity_spans(text)
    )
    flagged = stored(flagged, "personal-documents")
    with working_tables() as store:
        content = F.first(text).alias("text"), F.first("spans").alias("spans")
        texts = flagged.groupBy("key.text_hash").agg(
            F.count("*").alias("copies"), *content
        )
        texts = store(texts, "personal-texts")
        telling = _DisclosureScorer(documents, texts, policy, store).telling_terms()
        terms = stored(
            _find_disclosing_term_spans(texts, store(telling, "telling-terms"), policy),
            "term-spans",
        )

    merged = F.sort_array(
        F.concat("spans", F.coalesce("term_spans", F.array().cast(_SPAN_ARRAY_TYPE)))
    )
    tasks = terms.select(
        "text_hash", F.ceil(F.col("copies") / _COPIES_PER_TASK).alias("tasks")
    )
    personal = _salted_join_on_text_hash(
        flagged.select("*", "key.*"), terms, tasks, "doc_id", "left"
    )
    personal = personal.select("row", merged.alias("spans"))
    clean = rows.filter(~_has_entity(text)).select(
        "row", F.array().cast(_SPAN_ARRAY_TYPE).alias("spans")
    )
    fields = ("kind", "start", "end", "value")
    spans = F.transform(
        "spans", lambda span: F.struct(*[span[f].alias(f) for f in fields])
    )
    return unwrap_rows(personal.unionByName(clean), spans=spans)


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    broader_terms: Mapping[str, str] | None = None,
) -> DataFrame:
    """The documents with everything that :func:`find` marks hidden in ``text``.

    An entity becomes its kind, such as ``[EMAIL]``. A generalised term becomes what
    ``broader_terms`` has for its lower-case form, or else ``[TERM]``, and a removed one goes.
    Texts without spans, null ones included, and all other columns are unchanged.
    """
    broader = broader_terms or {}
    lookup = F.map_from_arrays(
        *[
            F.lit(list(side)).cast("array<string>")
            for side in (broader, broader.values())
        ]
    )

    def stand_in(span: Column, _: Column) -> Column:
        general = F.coalesce(
            F.try_element_at(lookup, F.lower(span["value"])), F.lit("[TERM]")
        )
        entity = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        kind = span["kind"]
        return (
            F.when(kind == REMOVED, "")
            .when(kind == GENERALISED, general)
            .otherwise(entity)
        )

    found = detect_pii(wrap_extra_columns(documents), policy)
    text = F.when(F.size("spans") > 0, to_valid_utf8()).otherwise(F.col("text"))
    return unwrap_rows(found, text=replace_spans(text, F.col("spans"), stand_in))


def _make_span(match: Column, kind: Column, rank: int) -> Column:
    return F.struct(
        match["start"], F.lit(rank), match["end"], kind, match["value"]
    ).cast(_SPAN_TYPE)


def _has_entity(text: Column) -> Column:
    def has(kind: _EntityRecognizer) -> Column:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        return kind.is_possible(text) & F.exists(matches, kind.is_valid)

    return reduce(or_, map(has, ENTITY_RECOGNIZERS.values()))


def _entity_hash(span: Column) -> Column:
    """One hash for an entity however it is written."""
    is_number = span["kind"].isin("card", "phone")
    value = F.when(is_number, _extract_digits(span["value"])).otherwise(
        F.lower(span["value"])
    )
    return F.xxhash64(span["kind"], value)


def _extract_distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


class _DisclosureScorer:
    """How far each term of each distinct text with an entity discloses any entity of that text.

    A text is never met as all its terms times all its entities. Among the pairs that it alone
    holds, a term discloses the rarest entity most, so only that one is tried. A pair that several
    texts hold is found from the shorter ones, so the longest text of a term or of an entity, such
    as a directory, is only asked whether it has the pair.
    """

    def __init__(
        self,
        corpus: DataFrame,
        texts: DataFrame,
        policy: DisclosurePolicy,
        store: Store,
    ) -> None:
        self._total = corpus.count()
        self._policy = policy
        self._store = store
        place = F.struct(F.octet_length("text").alias("size"), "text_hash").alias(
            "place"
        )

        named = F.explode(F.array_distinct(F.transform("spans", _entity_hash))).alias(
            "entity"
        )
        mentions = texts.select("text_hash", "copies", place, named)
        entities = mentions.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"),
            F.max("place").alias("entity_last"),
            F.struct(F.bit_xor("text_hash"), F.bit_xor(F.xxhash64("text_hash"))).alias(
                "holders"
            ),
        )
        self._entities = store(entities, "entity-counts")
        self._mentions = store(
            _with_counts(mentions, self._entities, "with_entity"), "mentions"
        )

        terms = corpus.select(
            F.explode(_extract_distinct_terms(to_valid_utf8())).alias("word")
        )
        terms = terms.groupBy(F.xxhash64("word").alias("term")).agg(
            F.count("*").alias("with_term")
        )
        rarest = self._mentions.groupBy("text_hash").agg(
            F.min("with_entity").alias("rarest")
        )
        words = texts.join(rarest, "text_hash").select(
            "text_hash",
            "copies",
            "rarest",
            place,
            F.explode(_extract_distinct_terms(F.col("text"))).alias("word"),
        )
        uses = words.withColumn("term", F.xxhash64("word")).drop("word")
        uses = _with_counts(uses, store(terms, "term-counts"), "with_term")
        self._uses = store(uses, "term-uses")

    def telling_terms(self) -> DataFrame:
        """Each ``text_hash`` and ``term`` whose worst ``disclosure`` reaches the policy's."""
        alone = self._disclosure("copies", "rarest").alias("disclosure")
        single = self._uses.filter(F.lit(self._policy.min_texts <= 1))
        found = single.select("text_hash", "term", alone).unionByName(self._recurring())
        telling = found.filter(F.col("disclosure") >= self._policy.generalise_from)
        return telling.groupBy("text_hash", "term").agg(
            F.max("disclosure").alias("disclosure")
        )

    def _recurring(self) -> DataFrame:
        """The disclosures of the pairs that several texts hold, once for each of those texts."""
        meetings = self._store(self._meetings(), "meetings")
        pairs = meetings.groupBy(
            *_TERM_ENTITY_KEY, "with_term", "with_entity", "last"
        ).agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        has_term = self._uses.selectExpr(
            "text_hash AS last", "term", "true AS has_term"
        )
        has_entity = self._mentions.selectExpr("text_hash AS last", "entity", "copies")
        in_last = F.when(F.col("has_term"), F.col("copies"))
        disclosure = self._disclosure(
            F.col("with_both") + F.zeroifnull(in_last), "with_entity"
        )
        pairs = (
            pairs.join(has_term, ["last", "term"], "left")
            .join(has_entity, ["last", "entity"], "left")
            .filter(
                F.col("texts") + in_last.isNotNull().cast("int")
                >= self._policy.min_texts
            )
            .filter(disclosure >= self._policy.generalise_from)
            .withColumns(
                {"disclosure": disclosure, "last": F.when(in_last > 0, F.col("last"))}
            )
        )
        pairs = self._store(
            pairs.select(*_TERM_ENTITY_KEY, "texts", "last", "disclosure"), "pairs"
        )
        met = join_with_hot_key_broadcast(
            meetings.drop("last"), pairs, heaviest(pairs, _TERM_ENTITY_KEY, "texts")
        )
        asked = pairs.dropna().withColumnRenamed("last", "text_hash")
        return (
            met.select(*asked.columns)
            .union(asked)
            .select("text_hash", "term", "disclosure")
        )

    def _meetings(self) -> DataFrame:
        """The pairs in each text that is the last of neither, with the ``last`` both may be in.

        Entities in the very same texts are disclosed alike, so one stands for them all. A term that
        is too common to disclose an entity even if it came with its every mention is left out.
        """
        stand_ins = self._entities.groupBy("holders").agg(
            F.min("entity").alias("entity")
        )
        hot = heaviest(self._entities, ["entity"], "with_entity")
        mentions = self._mentions.filter("place < entity_last")
        mentions = join_with_hot_key_broadcast(
            mentions, stand_ins.select("entity"), hot, "left_semi"
        )
        mentions = mentions.select("text_hash", "entity", "with_entity", "entity_last")
        mentions = self._store(mentions, "recurring-mentions")

        sizes = F.max("with_entity").alias("commonest"), F.count("*").alias("entities")
        sharing = (
            self._mentions.filter("with_entity > copies")
            .groupBy("text_hash")
            .agg(*sizes)
        )
        uses = self._uses.join(sharing, "text_hash").filter(
            self._might_tell("commonest")
        )
        lasts = uses.groupBy("term").agg(
            F.max("place").alias("term_last"), F.count("*").alias("n")
        )
        uses = _with_counts(uses, self._store(lasts, "term-lasts"), "n").filter(
            "place < term_last"
        )
        uses = self._store(uses, "recurring-uses")

        tasks = F.ceil(F.sum("entities") / _PAIRS_PER_TASK).alias("tasks")
        last = F.least("term_last", "entity_last")["text_hash"].alias("last")
        return (
            _salted_join_on_text_hash(
                uses, mentions, uses.groupBy("text_hash").agg(tasks), "term"
            )
            .filter(self._might_tell("with_entity"))
            .select(
                "text_hash",
                "copies",
                *_TERM_ENTITY_KEY,
                "with_term",
                "with_entity",
                last,
            )
        )

    def _might_tell(self, with_entity: str) -> Column:
        rarity = F.pow(
            self._total / F.col(with_entity), 1.0 - self._policy.generalise_from
        )
        return F.col("with_term") + self._policy.smoothing <= F.ceil(
            F.col(with_entity) * rarity
        )

    def _disclosure(self, with_both: Column | str, with_entity: str) -> Column:
        """Null for an entity that is in every document, and so has no information to disclose."""
        share = F.try_divide(with_both, F.col("with_term") + self._policy.smoothing)
        return 1 + F.try_divide(F.log(share), F.log(self._total / F.col(with_entity)))


def _with_counts(rows: DataFrame, counts: DataFrame, weight: str) -> DataFrame:
    return join_with_hot_key_broadcast(
        rows, counts, heaviest(counts, counts.columns[:1], weight)
    )


def _salted_join_on_text_hash(
    rows: DataFrame,
    others: DataFrame,
    tasks: DataFrame,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``text_hash``. A heavy text's ``rows`` are dealt by ``spread`` over its ``tasks``."""
    heavy = (
        tasks.filter("tasks > 1")
        .orderBy(F.desc("tasks"), "text_hash")
        .limit(MAX_HOT_KEYS)
    )
    count = F.coalesce("tasks", F.lit(1))

    def dealt(side: DataFrame, task: Column) -> DataFrame:
        return side.join(F.broadcast(heavy), "text_hash", "left").withColumn(
            "task", task
        )

    rows = dealt(rows, F.pmod(F.xxhash64(spread), count)).drop("tasks")
    others = dealt(others, F.explode(F.sequence(F.lit(0), count - 1))).drop("tasks")
    return rows.join(others, ["text_hash", "task"], how)


def _find_disclosing_term_spans(
    texts: DataFrame, telling: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Per text with telling terms: its ``copies``, and where those stand outside its entities."""
    blanked = replace_spans(
        F.col("text"), F.col("spans"), lambda _, size: F.repeat(F.lit(" "), size)
    )
    found = let(blanked, lambda text: find_spans(text, _TERM_PATTERN))
    words = texts.select("text_hash", "copies", F.explode_outer(found).alias("word"))
    words = words.withColumn("term", F.xxhash64(F.lower("word.value")))
    kind = F.when(F.col("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    spans = F.collect_list(
        _make_span(F.col("word"), kind, len(ENTITY_RECOGNIZERS))
    ).alias("term_spans")
    return (
        words.join(telling, ["text_hash", "term"])
        .groupBy("text_hash", "copies")
        .agg(spans)
    )
