"""Finding and masking personal data, including identifiers that no fixed rule describes.

Email addresses, network addresses, card numbers and phone numbers are recognised by their form.
They are the seeds, with any value that follows a label such as ``password:``. The words around them
become patterns such as ``reach me at _``, and patterns and the values they hold form a graph. A
pattern is trusted when most of its distinct values are; it then vouches for its other values, which
may in turn lift further patterns (after Agichtein and Gravano, 2000). Only built-in functions are
used, and a text is searched in linear time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from revloom.functions.expressions import bind, null_to_zero
from revloom.llm.documents import wrap_rows, document_key, unwrap_rows
from revloom.llm.lookups import LookupTable
from revloom.sources.scratch import read_snapshots, snapshot


@dataclass(frozen=True)
class PiiMatcher:
    """A regular expression, and a test that its matches have to pass."""

    regex: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, "[.]"), lambda part: part.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep a long run of letters or digits
# from being searched again at every offset, and from overflowing the matcher's stack.
SEED_MATCHERS = {
    "email": PiiMatcher(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": PiiMatcher(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    "card": PiiMatcher(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": PiiMatcher(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}

# What patterns can discover: a token of six or more characters that holds a digit, @ or _.
IDENTIFIER = "identifier"
_IDENTIFIER_MATCHER = PiiMatcher(
    r"(?<![\p{L}0-9@_.+/-])(?=[\p{L}.+/-]*+[0-9@_])[\p{L}0-9@_.+/-]{5,}[\p{L}0-9]"
)
_PREFILTER_PATTERN = "[0-9@_]"

# Labels that announce a credential or an official number when ":" or "=" follows them.
SEED_LABELS = (
    "api_key",
    "apikey",
    "iban",
    "passport",
    "passwd",
    "password",
    "secret",
    "token",
)

PII_KINDS = (*SEED_MATCHERS, IDENTIFIER)
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# A pattern is made of the words within this many characters of a value. Quotes are not words.
_CONTEXT_CHARS = 64
_CONTEXT_WORD_PATTERN = r"""[^\s"']+"""


@dataclass(frozen=True)
class ConfidenceConfig:
    """When a pattern is trusted, and how far.

    Its confidence is the summed confidence of its distinct values, divided by their number plus
    one. It needs ``min_confidence`` and ``min_support`` trusted values. A discovered value gets its
    best pattern's confidence times ``decay``, which keeps long chains from drifting.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    trust: ConfidenceConfig = ConfidenceConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``: each find's ``kind``, ``start`` and exclusive ``end``, in code points.

    Seeds are the leftmost matches of each form that pass its test; those of different kinds may
    overlap. A labelled or discovered identifier is marked wherever it stands clear of them, in any
    context. ``known`` may list identifiers, as ``value``, that serve as further seeds. Spans are
    ordered by start and then as in ``KINDS``.

    Null and empty texts have no spans. Repeated rows and null ids are returned like any other row,
    and copies lend a pattern no support. A column named ``spans`` is replaced. Texts of any length
    are searched whole, and no rows give no rows.
    """
    return unwrap_rows(_with_spans(docs, trust, known), spans=col("spans"))


def redact_personal_data(
    docs: DataFrame,
    trust: ConfidenceConfig = ConfidenceConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace what ``find_personal_data`` finds in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans give one tag. Texts without spans, null ones included, and all other columns
    stay as they are.
    """
    return unwrap_rows(
        _with_spans(docs, trust, known), text=_mask_spans(col("row.text"), col("spans"))
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """One row per seed and per possible identifier, with its ``value`` and its ``patterns``."""
    text = col("text")
    forms = enumerate([*SEED_MATCHERS.values(), _IDENTIFIER_MATCHER])
    matches = sort_array(
        concat(*(_find_valid_matches(text, form, kind_no) for kind_no, form in forms))
    )

    def with_patterns(characters: Column) -> Column:
        return transform(
            bind(matches, _drop_overlapping_identifiers),
            lambda match: match.withField(
                "patterns", _extract_context_patterns(characters, match)
            ),
        )

    searched = docs.filter(text.rlike(_PREFILTER_PATTERN)).select(
        document_key().alias("key"), text
    )
    return searched.select("key", inline(bind(_encode_utf32(text), with_patterns)))


def discover_identifiers(
    mentions: DataFrame,
    trust: ConfidenceConfig = ConfidenceConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Each trusted ``value`` with its ``confidence`` and the ``step`` that found it; seeds have 0.

    The search ends with the first step that finds nothing new.
    """
    pairs = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    links = snapshot(pairs, "links").rows
    degrees = snapshot(
        links.groupBy("value").agg(count("*").alias("n_links")), "degrees"
    ).rows
    is_labelled = col("pattern").rlike(
        rf"(?<!\p{{L}})({'|'.join(SEED_LABELS)}) ?[:=] [_<]"
    )
    seeds = mentions.filter(col("kind_no") < len(SEED_MATCHERS)).select("value")
    seeds = seeds.union(links.filter(is_labelled).select("value"))
    if known is not None:
        seeds = seeds.unionByName(known.select("value"))
    found = seeds.distinct().withColumn("confidence", lit(1.0))

    steps = []
    while not steps or steps[-1].n_rows:
        steps.append(snapshot(found.withColumn("step", lit(len(steps))), "trusted"))
        trusted = read_snapshots(steps)
        if steps[-1].n_rows:
            values = LookupTable(
                degrees.join(trusted, "value", "left"), ["value"], uses="n_links"
            )
            found = _propagate_confidence(
                values.attach(links, spread_by="pattern"), trust
            )
    return trusted


def _propagate_confidence(links: DataFrame, trust: ConfidenceConfig) -> DataFrame:
    """Score the patterns by their values, and return the new values of those that are trusted."""
    patterns = links.groupBy("pattern").agg(
        count("*").alias("n_links"),
        count("confidence").alias("support"),
        (F.sum("confidence") / (count("*") + 1)).alias("score"),
    )
    is_trusted = (col("support") >= trust.min_support) & (
        F.round("score", 9) >= trust.min_confidence
    )
    # Patterns with too little support are left out early; the rest are needed to spread hot ones.
    scores = patterns.filter(col("n_links") > trust.min_support).select(
        "pattern", "n_links", when(is_trusted, col("score")).alias("score")
    )
    open_links = links.filter(col("confidence").isNull())
    scored = LookupTable(scores, ["pattern"], uses="n_links").attach(
        open_links, "value", "inner"
    )
    best = (trust.decay * F.max("score")).alias("confidence")
    return scored.filter(col("score").isNotNull()).groupBy("value").agg(best)


def _with_spans(
    docs: DataFrame, trust: ConfidenceConfig, known: DataFrame | None
) -> DataFrame:
    mentions = snapshot(find_mentions(docs), "mentions").rows
    trusted = discover_identifiers(mentions, trust, known)

    is_seed = col("kind_no") < len(SEED_MATCHERS)
    possible = mentions.filter(~is_seed)
    counted = possible.groupBy("value").count()
    values = LookupTable(
        counted.join(trusted, "value", "left"), ["value"], uses="count"
    )
    discovered = values.attach(possible, spread_by="key").filter(
        col("confidence").isNotNull()
    )
    finds = mentions.filter(is_seed).unionByName(discovered.select(mentions.columns))

    def named(find: Column) -> Column:
        kind = lit(list(PII_KINDS))[find["kind_no"]]
        return struct(
            kind.alias("kind"), find["start"].alias("start"), find["end"].alias("end")
        )

    in_order = sort_array(collect_set(struct("start", "kind_no", "end")))
    spans = snapshot(
        finds.groupBy("key").agg(transform(in_order, named).alias("spans")), "spans"
    )
    # A text that was not worth searching has no spans, so it need not be shuffled to look for them.
    is_searched = coalesce(col("text").rlike(_PREFILTER_PATTERN), lit(False))
    searched = wrap_rows(docs.filter(is_searched), key=document_key()).join(
        spans.rows, "key", "left"
    )
    joined = searched.unionByName(
        wrap_rows(docs.filter(~is_searched)), allowMissingColumns=True
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def _find_valid_matches(text: Column, form: PiiMatcher, kind_no: int) -> Column:
    """The valid matches with their places, which follow from the lengths of the gaps between."""

    def placed(values: Column) -> Column:
        def place(value: Column, end: Column) -> Column:
            start = (end - length(value)).alias("start")
            kind = lit(kind_no).alias("kind_no")
            return struct(start, kind, end.alias("end"), value.alias("value"))

        gaps = F.slice(split(text, form.regex), 1, size(values))
        advances = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        ends = _prefix_scan(advances, lambda own, earlier: own + earlier)
        matches = zip_with(values, ends, place)
        valid = F.filter(matches, lambda match: form.is_valid(match["value"]))
        return when(size(values) > 0, valid).otherwise(array())

    return bind(regexp_extract_all(text, lit(form.regex), 0), placed)


def _drop_overlapping_identifiers(ordered: Column) -> Column:
    def keep(reach: Column) -> Column:
        def stays(match: Column, i: Column) -> Column:
            next_start = coalesce(get(ordered, i + 1)["start"], match["end"])
            last_end = null_to_zero(get(reach, i - 1))
            is_clear = (last_end <= match["start"]) & (match["end"] <= next_start)
            return (match["kind_no"] < len(SEED_MATCHERS)) | is_clear

        return F.filter(ordered, stays)

    return bind(_prefix_scan(ordered["end"], greatest), keep)


def _extract_context_patterns(characters: Column, match: Column) -> Column:
    """Up to three patterns. One word is weak evidence, so that one also fixes the value's shape."""

    def words(start: Column, end: Column) -> Column:
        plain = regexp_replace(
            lower(_slice_utf32(characters, start, end)), "[0-9]+", "0"
        )
        return regexp_extract_all(plain, lit(_CONTEXT_WORD_PATTERN), 0)

    start = match["start"]
    end = match["end"]
    value = match["value"]
    before = reverse(words(greatest(start - _CONTEXT_CHARS, lit(0)), start))
    after = get(words(end, end + _CONTEXT_CHARS), 0)
    shape = (
        when(value.contains("@"), " <address>")
        .when(value.rlike(r"\p{L}"), " <code>")
        .otherwise(" <number>")
    )

    def patterns(before: Column) -> Column:
        last = get(before, 0)
        second_last = get(before, 1)
        return array(
            concat(last, shape),
            concat(second_last, lit(" "), last, lit(" _")),
            concat(last, lit(" _ "), after),
        )

    return F.filter(bind(before, patterns), lambda pattern: pattern.isNotNull())


def _mask_spans(text: Column, spans: Column) -> Column:
    def rewrite(characters: Column, reach: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            done = null_to_zero(get(reach, i - 1))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = _slice_utf32(characters, done, span["start"])
            return when(span["start"] >= done, concat(gap, tag))

        rest = _slice_utf32(characters, element_at(reach, -1), octet_length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    furthest = _prefix_scan(spans["end"], greatest)
    rewritten = bind(
        _encode_utf32(text),
        lambda characters: bind(furthest, lambda reach: rewrite(characters, reach)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of non-negative numbers, in logarithmically many passes."""

    def widen(totals: Column, doubling: Column) -> Column:
        reach = F.pow(lit(2), doubling).cast("int")
        return transform(
            totals, lambda own, i: combine(own, null_to_zero(get(totals, i - reach)))
        )

    def scan(numbers: Column) -> Column:
        doublings = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(doublings, numbers, widen)

    return bind(numbers.cast("array<int>"), scan)


def _encode_utf32(text: Column) -> Column:
    """Four bytes per code point, so that cutting a long text does not count from its start."""
    return encode(make_valid_utf8(text), "UTF-32")


def _slice_utf32(characters: Column, start: Column, end: Column) -> Column:
    # Decoding drops a leading byte order mark, so one is supplied to protect any in the text.
    piece = substring(characters, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(b"\x00\x00\xfe\xff"), piece), "UTF-32")
