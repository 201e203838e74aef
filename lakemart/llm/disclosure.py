"""Finding and masking personal data, and terms that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import saved
from lakemart.llm.texts import without

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalised", "removed")

# Each pattern finds what its plain form would, in time linear in the text:
# possessive runs never backtrack, and a run is only tried from its start or from
# the end of the match before it (\G).
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+\.[0-9]+\.[0-9]+\.[0-9]+
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+, of 14 to 19 digits in all
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
TERM = r"\p{L}{3,}+"
# Words on either side of a term that tell whether two passages are copies.
TERM_REACH = 8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda value: F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}
# Texts without this character have no match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def _located(
    text: Column, pattern: str, chosen: Callable[[Column], Column] | None = None
) -> Column:
    """Matches in order, or the chosen ones, as structs of start, end (in characters) and value."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda value, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        longer = F.concat(state["all"], F.array(one))
        if chosen:
            longer = F.when(chosen(x["value"]), longer).otherwise(state["all"])
        return F.struct(end.alias("at"), longer.alias("all"))

    return F.aggregate(
        found, F.struct(F.lit(0).alias("at"), none.alias("all")), step, lambda state: state["all"])


def _personal(text: Column, reach: int) -> Column:
    """Every confirmed match of every kind, with a hash of ``reach`` characters on either side."""
    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda x: CHECKS[kind](x["value"]))
        spans = F.transform(valid, lambda x: F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            x["end"].alias("end"), x["value"].alias("value"), F.xxhash64(
                F.substring(text, F.greatest(x["start"] - reach, F.lit(0)) + 1,
                            F.least(x["start"], F.lit(reach))),
                F.substring(text, x["end"] + 1, F.lit(reach))).alias("passage")))
        needs = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
        return F.when(needs, spans)

    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string,"
                          "passage:bigint>>")
    return F.array_sort(F.concat(*(F.coalesce(of_kind(*x), none) for x in enumerate(KINDS))))


def _terms(text: Column, spans: Column) -> Column:
    """The words of a text outside its personal data, in lower case."""
    rest = F.when(F.size(spans) > 0, _replaced(text, spans, lambda s: F.lit(" "))).otherwise(text)
    return F.transform(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0)), F.lower)


def _term_counts(found: DataFrame) -> DataFrame:
    """In how many different texts each term occurs, outside their personal data."""
    copies = found.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1")
    words = found.join(saved(copies, "copies"), "copy", "left").select(
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.explode(F.array_distinct(_terms(F.col("text"), F.col("spans")))).alias("term"))
    # The shares of a text's copies add up to one text.
    return words.groupBy("term").agg(F.round(F.sum(1 / F.col("copies"))).alias("n_term"))


def _shared(passages: Column, elsewhere: Column) -> Column:
    """The information that a term carries about an entity, from the passages that hold both
    and the texts that hold the term alone."""
    return F.col("information") + F.log2((passages - 1) / (passages + F.greatest(elsewhere, F.lit(0))))


def _together(found: DataFrame, entities: DataFrame, words: DataFrame, generalise: float) -> DataFrame:
    """Each entity with each term of the texts that hold it, and the passages of both.

    Terms too common to disclose an entity, even if they were in all of its passages, are
    not paired with it. So a text with many entities is not multiplied by all its words.
    """
    texts = found.where(F.size("spans") > 0).join(entities.select("copy"), "copy", "left_semi")
    own = texts.select("copy", _terms(F.col("text"), F.col("spans")).alias("words"))
    around = F.transform("words", lambda word, i: F.struct(word.alias("term"), F.xxhash64(F.slice(
        "words", F.greatest(i - TERM_REACH + 1, F.lit(1)), F.least(i, F.lit(TERM_REACH)) + TERM_REACH + 1
    )).alias("term_passage")))
    terms = own.select("copy", F.explode(around).alias("t")).groupBy("copy", "t.term").agg(
        F.min("t.term_passage").alias("term_passage"))
    most = _shared(F.col("n_entity"), F.col("n_term") - F.col("entity_texts"))
    return terms.join(words, "term").join(entities, "copy").where(
        most >= generalise * F.col("information")).select(
        "copy", "entity", "passage", "term", "term_passage")


def _disclosing(
    together: DataFrame, words: DataFrame, known: DataFrame, generalise: float, remove: float
) -> DataFrame:
    """Pairs (entity, term) whose co-occurrence gives the entity away, and how to act."""
    pairs = together.groupBy("entity", "term", "term_passage").agg(
        F.min("passage").alias("passage"), F.count("*").alias("texts")).groupBy(
        "entity", "term", "passage").agg(F.sum("texts").alias("texts")).groupBy(
        "entity", "term").agg(F.count("*").alias("passages"), F.sum("texts").alias("texts"))
    rated = saved(pairs.where("passages > 1"), "pairs").join(words, "term").join(known, "entity")
    shared, information = _shared(F.col("passages"), F.col("n_term") - F.col("texts")), F.col("information")
    return rated.where(shared >= generalise * information).select("entity", "term", F.when(
        shared >= remove * information, "removed").otherwise("generalised").alias("kind"))


def find_personal_data(
    docs: DataFrame, id: str = "doc_id", text: str = "text", reach: int = 64,
    generalise: float = 0.85, remove: float = 0.95, keep_text: bool = False,
) -> DataFrame:
    """Locate personal data, and terms that disclose it, in every text.

    Returns the input's columns, without the text unless ``keep_text``, and ``spans``: structs of start,
    order, kind, end and value, sorted by start and then kind. Positions count
    characters, ends are exclusive. Email addresses, IP addresses, payment cards
    and phone numbers are the protected entities. Their spans are always there.

    A term discloses an entity if the information that it carries about it is a
    large share of the entity's own: pointwise mutual information over information
    content, with frequencies from the whole corpus. Every word of a text that
    holds the entity is a candidate, however far off. Copies of a passage count
    once, whether they surround the entity (``reach`` characters on either side)
    or the term. One co-occurrence is taken off the count, as a text is no evidence
    about itself; this weighs most on small counts. In the texts that hold the
    entity, every occurrence of a term with a share of ``generalise`` or more gets
    a span of that kind, from ``remove`` on one of kind ``removed``.

    Null and empty texts have no spans. Repeated rows are treated alike. An input
    column named ``spans`` is replaced.
    """
    rest = without(docs, ["spans", "_row", "_copy", "_text", text])
    own = [f"`{c}`" for c in rest.columns]
    found = saved(docs.select(
        *(docs[c] for c in own), F.xxhash64(F.col(id), F.col(text)).alias("_row"),
        F.xxhash64(text).alias("_copy"), F.col(text).alias("_text"), _personal(F.col(text), reach).alias("spans")), "personal")
    texts = found.select(F.col("_copy").alias("copy"), F.col("_text").alias("text"), "spans")

    entities = saved(texts.select("copy", F.explode("spans").alias("s")).groupBy(
        "copy", F.lower("s.value").alias("entity")).agg(F.min("s.passage").alias("passage")), "entities")
    size = texts.agg(F.count_distinct("copy").alias("size"))
    information = F.log2(F.col("size") / F.least("n_entity", "size"))
    # An entity in a single passage has no evidence beside that passage.
    known = saved(entities.groupBy("entity", "passage").agg(F.count("*").alias("n")).groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.sum("n").alias("entity_texts")).where("n_entity > 1").crossJoin(
        F.broadcast(size)).withColumn("information", information), "known")
    words = saved(_term_counts(texts), "words")
    together = saved(_together(texts, entities.join(known, "entity"), words, generalise), "together")
    pairs = _disclosing(together, words, known, generalise, remove)
    terms = together.join(pairs, ["entity", "term"]).groupBy("copy", "term").agg(
        F.max("kind").alias("kind")).groupBy(F.col("copy").alias("_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("_terms"))

    def span(x: Column) -> Column:
        kind = F.element_at("_terms", F.lower(x["value"]))
        order = F.when(kind == "removed", len(KINDS) + 1).otherwise(len(KINDS))
        return F.struct(x["start"].alias("start"), order.alias("order"), kind.alias("kind"),
                        x["end"].alias("end"), F.lower(x["value"]).alias("value"))

    places = F.filter(
        _located(F.col("_text"), TERM, lambda value: F.map_contains_key("_terms", F.lower(value))),
        lambda x: ~F.exists("spans", lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"])))
    plain = F.transform("spans", lambda s: F.struct(
        *(s[x].alias(x) for x in ("start", "order", "kind", "end", "value"))))
    every = F.when(F.col("_terms").isNull(), plain).otherwise(
        F.array_sort(F.concat(plain, F.transform(places, span))))
    private = F.size("spans") > 0
    body = F.col("_text") if keep_text else F.when(private, F.col("_text"))
    # Texts without personal data match nothing; their own keys spread them evenly.
    keyed = found.select(*own, "spans", body.alias("_text"), F.when(
        private, F.col("_copy")).otherwise(F.col("_row")).alias("_key"))
    columns = [F.col("_text").alias(c) if c == text else keyed[f"`{c}`"] for c in without(
        docs, ["spans", "_row", "_copy", "_text", *([] if keep_text else [text])]).columns]
    return keyed.join(terms, "_key", "left").select(*columns, every.alias("spans"))


def _replaced(text: Column, spans: Column, tag: Callable[[Column], Column]) -> Column:
    """The text with a tag in place of each span."""
    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["parts"]).otherwise(
                F.concat(state["parts"], F.array(before, tag(s)))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, or dropped if that is ``removed``."""
    def tag(s: Column) -> Column:
        return F.when(s["kind"] == "removed", "").otherwise(F.concat(
            F.lit("<"), F.when(s["kind"] == "generalised", "term").otherwise(s["kind"]), F.lit(">")))

    return F.when(F.size(spans) > 0, _replaced(text, spans, tag)).otherwise(text)
