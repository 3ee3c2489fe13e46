"""Personal data in text: fixed patterns, and identifiers learnt from their contexts.

Addresses and numbers with a known form are the seeds. The words before them are contexts; a
context is trusted by the share of different values after it that are known, and a value by
the trusted contexts it occurs in. Trusted values become known in turn, so identifiers
of other forms are found wherever they occur. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.graphs import stored

# The kinds and what they look like. Quantifiers that never give back and look-behinds keep
# the search linear in the text; the matches are the leftmost ones without overlap. Runs of
# digits are matched only where their number of digits fits a card. Patterns of numbers begin with
# the digit, so what comes before is looked at only there and not at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = list(PATTERNS)
#: The kind of values that only their contexts reveal.
LEARNT = "identifier"

MIN_KNOWN_VALUES = 3
MIN_TRUST = 0.8
MIN_LENGTH = 6
#: Contexts are first tried on one text in so many.
PARTS = (64, 8)

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Characters that stand for a span: one at its start, the other after it or for its other characters.
_MARKS = "\ue000\ue001"
_NAMED = rf"[\p{{L}}\p{{N}}{_MARKS[0]}]"
_CODED = f"[0-9{_MARKS[0]}]"
# What may surround a value that is a word.
_OPENING, _CLOSING = "\"'([{<", "\"')]}>.,;:!?…"
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_BLOCK = 1024
# Numbers of 64 bits in a sieve. With up to 50,000 hashes in it, it lets few others pass.
_SIEVE = 8192
# Whether a word is asked for, by its text, its context and the sieve.
_Asked = Callable[[Column, Column, Column], Column]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it, in steps that double their reach.

    ``combine`` takes whole numbers from 0, and 0 must change nothing.
    """
    def all_steps(values: Column, size: Column) -> Column:
        reaches = F.transform(F.sequence(F.lit(0), F.length(F.bin(size))), lambda k: F.call_function("shiftleft", F.lit(1), k))
        return F.aggregate(reaches, values, lambda found, reach: F.zip_with(found, F.concat(
            F.array_repeat(F.lit(0), F.least(reach, size)), F.slice(found, F.lit(1), F.greatest(size - reach, F.lit(0)))), combine))

    return _once(values, lambda v: F.when(F.size(v) > 1, _once(F.size(v), lambda size: all_steps(v, size))).otherwise(v))


def _matches(text: Column, pattern: str) -> Column:
    """Every match (``value``) with its position in characters (``start``, ``end``)."""
    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        ends = _running(F.zip_with(values, gaps, lambda v, g: F.length(v) + F.length(g)), lambda a, b: a + b)
        return F.zip_with(values, ends, lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(none))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text in blocks of equal length."""
    first = F.floor(start / _BLOCK).cast("int")
    some = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), start % _BLOCK + 1, end - start)


def _replaced(text: Column, spans: Column, whole: Callable[[Column, Column], Column],
              rest: Callable[[Column], Column] | None = None) -> Column:
    """The text with sorted spans replaced by ``whole(span, value)``.

    A span that starts within an earlier one is replaced by ``rest`` of the number of
    characters that it goes beyond it, or by nothing. The text is cut into blocks first, as finding
    a place from the start of a long one takes long.
    """
    def pieces(blocks: Column, spans: Column, covered: Column) -> Column:
        def piece(s: Column, at: Column) -> Column:
            beyond = rest(F.greatest(s["end"] - at, F.lit(0))) if rest else F.lit("")
            return F.when(s["start"] < at, beyond).otherwise(
                F.concat(_cut(blocks, at, s["start"]), whole(s, _cut(blocks, s["start"], s["end"]))))

        before = F.concat(F.array(F.lit(0)), F.slice(covered, F.lit(1), F.size(spans) - 1))
        end = _cut(blocks, F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.zip_with(spans, before, piece), ""), end)

    in_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return _once(spans, lambda found: F.when(F.size(found) > 0, _once(in_blocks, lambda blocks: _once(
        _running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), lambda covered: pieces(blocks, found, covered))))
        .otherwise(text))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit is doubled."""
    doubled = F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, F.element_at(doubled, digit + 1)).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    count = F.length(_digits(value))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end"))
                       ).cast(_SPANS)


def base_spans(text: Column) -> Column:
    """Spans (``start``, ``kind``, ``end``) of the four fixed kinds, in order; kinds count from 0.

    Emails; IPv4 addresses with parts up to 255; card numbers of 14 to 19 digits with a right
    check digit; phone numbers with ``+`` and 10 to 15 digits. NULL has none.
    """
    def found_if(sign: Column, spans: Column) -> Column:
        return F.when(sign, spans).otherwise(F.array().cast(_SPANS))

    emails = found_if(text.contains("@"), _spans(text, "email"))
    phones = found_if(text.contains("+"), _spans(text, "phone"))
    # All other kinds have digits, for which the text is searched once.
    numbers = found_if(text.rlike("[0-9]"), F.concat(_spans(text, "ip"), _spans(text, "card"), phones))
    return F.array_sort(F.concat(emails, numbers))


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _unmarked(text: Column) -> Column:
    """The text without characters that are used as marks."""
    return F.when(text.contains(_MARKS[0]) | text.contains(_MARKS[1]), F.translate(text, _MARKS, "  ")).otherwise(text)


def _sieve(hashes: DataFrame) -> Column:
    """A value of fixed size that tells which hashes may be among those of the first column.

    Texts are searched with it before anything is joined, so that only words that may be wanted become rows.
    """
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(64 * _SIEVE))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bits = hashes.select(F.floor(bit / 64).cast("long").alias("place"), value.alias("bits"))
    places = hashes.sparkSession.range(_SIEVE).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("bits"))
    numbers = places.union(bits).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    return numbers.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "bits"))), lambda n: n["bits"])).scalar()


def _passes(sieve: Column, value: Column) -> Column:
    bit = F.pmod(value, F.lit(64 * _SIEVE))
    return F.getbit(F.get(sieve, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1


def _in_context(texts: DataFrame, words: Column, asked: _Asked, sieve: Column | None) -> DataFrame:
    """A row for each of the ``words`` (``text`` and ``start``) that is ``asked`` for by its text and context.

    Only words with letters, digits or a mark count. ``context`` is a hash of the two such words before, in which
    known values and words with a digit are all alike. It is 0 for the first two words of a text and
    after two coded words, which say nothing about the next.
    """
    def term(word: Column) -> Column:
        return F.when(word.rlike(_CODED), "#").otherwise(F.lower(word))

    def context(before: Column, last: Column) -> Column:
        return F.when(before.isNull() | ((before == "#") & (last == "#")), 0).otherwise(F.xxhash64(before, last))

    named = texts.select("id", "text_key", F.filter(words, lambda w: w["text"].rlike(_NAMED)).alias("w"))
    named = named.select("id", "text_key", "w", F.transform("w", lambda w: term(w["text"])).alias("terms"),
                         (F.lit(None) if sieve is None else sieve).alias("sieve"))
    # The list is laid beside its terms, moved by one and by two places.
    none = F.array(F.lit(None).cast("string"))
    places = F.arrays_zip(F.col("w").alias("word"), F.concat(none, "terms").alias("last"), F.concat(none, none, "terms").alias("before"))
    wanted = F.filter(places, lambda k: (F.length(k["word"]["text"]) >= MIN_LENGTH)
                      & asked(k["word"]["text"], context(k["before"], k["last"]), F.col("sieve")))
    rows = named.select("id", "text_key", F.explode(wanted).alias("k"))
    return rows.select("id", "text_key", F.col("k.word.text").alias("word"), F.col("k.word.start").alias("start"),
                       context(F.col("k.before"), F.col("k.last")).alias("context"), F.col("k.word.text").startswith(_MARKS[0]).alias("seed"))


def _mentions(texts: DataFrame, asked: _Asked, sieve: Column | None = None) -> DataFrame:
    """Words of six characters or more in all ``texts`` (``id``, ``text_key``, ``text``) that are ``asked`` for.

    ``seed`` marks spans of the fixed kinds, each taken as one word, and ``coded`` these and words with a digit.
    """
    text = _unmarked(F.col("text"))
    marked = _replaced(text, base_spans(text), lambda s, v: F.concat(F.lit(f" {_MARKS[0]}"), F.hex(F.xxhash64(v)), F.lit(" ")))
    words = texts.select("id", "text_key", F.split(marked, r"\s+").alias("words"))
    return _in_context(words, F.arrays_zip(F.col("words").alias("text"), F.array().cast("array<int>").alias("start")), asked, sieve)


def _bare(word: Column) -> Column:
    """The word without the signs around it."""
    return F.rtrim(F.ltrim(word, F.lit(_OPENING)), F.lit(_CLOSING))


def _valued(mentions: DataFrame) -> DataFrame:
    """``mentions`` with a hash of each word as ``value``, without the signs around it."""
    opening = F.length("word") - F.length(F.ltrim("word", F.lit(_OPENING)))
    return (mentions.select("*", _bare(F.col("word")).alias("bare"), opening.alias("opening")).where(F.length("bare") >= MIN_LENGTH)
            .withColumn("value", F.xxhash64("bare")).withColumn("coded", F.col("word").rlike(_CODED)))


def _learn(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``edges`` of contexts and coded values: trusted contexts, and values to take as known.

    A context needs three different known values, and four fifths of all after it known.
    Known values only grow in number, so the steps end.
    """
    learnt = edges.select("value").limit(0)
    while True:
        told = edges.where("context != 0").join(learnt.withColumn("learnt", F.lit(True)), "value", "left")
        trusted = (told.groupBy("context").agg(F.count_if(F.col("seed") | F.col("learnt").isNotNull()).alias("known"), F.count("*").alias("codes"))
                   .where((F.col("known") >= MIN_KNOWN_VALUES) & (F.col("known") / (F.col("codes") + 0.1) >= MIN_TRUST)))
        trusted = stored(trusted, "trusted")
        now = stored(edges.where(~F.col("seed")).join(trusted, "context", "left_semi").select("value").distinct(), "identifiers")
        if now.count() <= learnt.count():
            return trusted, now
        learnt = now


def _plain_words(texts: DataFrame, trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words without a digit after trusted contexts, and the contexts that stay trusted with them.

    Most contexts are followed by too many such words to stay trusted. As more texts only
    add words, those that fail in a part of the texts are settled and left out of larger parts.
    """
    for share in (*PARTS, 1):
        part = texts.where(F.pmod("text_key", F.lit(share)) == 0)
        mentions = _mentions(part, lambda word, context, sieve: ~word.rlike(_CODED) & _passes(sieve, context), _sieve(trusted.select("context")))
        plain = _valued(mentions.join(trusted, "context")).where("not coded").select("context", "known", "codes", "value")
        plain = stored(plain.distinct(), "words")
        counted = plain.groupBy("context", "known", "codes").agg(F.count("*").alias("words"))
        stays = F.col("known") / (F.col("codes") + F.col("words") + 0.1) >= MIN_TRUST
        trusted = stored(trusted.join(counted.where(~stays).select("context"), "context", "left_anti"), "trusted")
    return plain, counted.where(stays).select("context")


def learn_identifiers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of values that only their contexts reveal, per different (``id``, ``text_key``).

    A context is the two words before a value, without regard to case. Contexts and values
    with a digit teach each other until nothing new is found; these values are found
    wherever they occur. A word without a digit is found after a trusted context whose
    values are known to four fifths, such words included, and elsewhere too if at least half of its
    contexts are of that kind.
    """
    texts = documents.select(F.col(id_column).alias("id"), _text_key(F.col(text_column)).alias("text_key"), F.col(text_column).alias("text"))
    none = texts.select("id", "text_key", F.array().cast(_SPANS).alias("learnt")).limit(0)
    coded = _valued(_mentions(texts.where(F.col("text").rlike("[0-9@]")), lambda word, *_: word.rlike(_CODED)))
    trusted, learnt = _learn(stored(coded.select("context", "value", "seed").distinct(), "contexts"))
    if not trusted.head(1):
        return none

    plain, for_words = _plain_words(texts, trusted)
    pairs = stored(plain.join(for_words, "context").select("context", "value"), "pairs")
    wanted = stored(learnt.select("value", F.lit(False).alias("judge")).union(
        pairs.select("value").distinct().select("value", F.lit(True))), "wanted")
    if not wanted.head(1):
        return none

    # Without such words, only texts with digits can hold what is wanted.
    some = texts if pairs.head(1) else texts.where(F.col("text").rlike("[0-9]"))
    search = (lambda word, _, sieve: _passes(sieve, F.xxhash64(_bare(word))), _sieve(wanted.select("value")))
    mentions = _mentions(some, *search)
    held = stored(_valued(mentions).join(wanted, "value").select("id", "text_key", "context", "value", "judge").distinct(), "held")
    after = pairs.withColumn("after", F.lit(True))
    common = (held.where("judge").select("context", "value").distinct().join(after, ["context", "value"], "left")
              .groupBy("value").agg(F.count("after").alias("n"), F.count("*").alias("all")).where("2 * n >= all").select("value"))
    everywhere = stored(learnt.union(common), "everywhere").withColumn("known", F.lit(True))

    # Positions are worked out for the texts that hold such values only.
    there = held.select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    some = texts.join(there, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_semi")
    found = (_valued(_placed(some, *search)).where("not seed").join(everywhere, "value", "left").join(after, ["context", "value"], "left")
             .where("known or after"))
    start = F.col("start") + F.col("opening")
    span = F.struct(start.alias("start"), F.lit(len(KINDS)).alias("kind"), (start + F.length("bare")).alias("end"))
    return stored(found.groupBy("id", "text_key").agg(F.collect_set(span).cast(_SPANS).alias("learnt")), "learnt-spans")


def _placed(texts: DataFrame, asked: _Asked, sieve: Column) -> DataFrame:
    """As :func:`_mentions`, with the ``start`` of each word in its text."""
    text, rest = _unmarked(F.col("text")), F.lit(_MARKS[1])
    marked = _replaced(text, base_spans(text), lambda s, v: F.rpad(F.lit(_MARKS[0]), s["end"] - s["start"], rest), lambda n: F.repeat(rest, n))
    words = _matches(F.col("marked"), rf"{_MARKS[0]}{_MARKS[1]}*+|[^\s{_MARKS}]++")
    rows = texts.select("id", "text_key", marked.alias("marked")).select("id", "text_key", words.alias("words"))
    return _in_context(rows, F.transform("words", lambda m: F.struct(m["value"].alias("text"), m["start"].alias("start"))), asked, sieve)


def find_private_data(documents: DataFrame, keep: list[str] | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The ``keep`` columns (the id by default) with ``base_spans`` and ``spans``.

    Both are sorted arrays of (``start``, ``kind``, ``end``) in characters, the end exclusive.
    ``spans`` has the base ones and learnt identifiers that overlap none of them. NULL and
    empty texts have none. Rows are neither merged nor dropped; repeated ids don't matter.
    """
    learnt = learn_identifiers(documents, id_column, text_column)
    names = keep or [id_column]
    rows = documents.select(*names, F.col(id_column).alias("_id"), _text_key(F.col(text_column)).alias("_text_key"),
                            F.coalesce(base_spans(F.col(text_column)), F.array().cast(_SPANS)).alias("base_spans"))
    free = F.filter("learnt", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (rows.join(learnt, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_text_key") == F.col("text_key")), "left")
            .withColumn("_spans", F.when(F.col("learnt").isNull(), F.col("base_spans"))
                        .otherwise(F.array_sort(F.concat("base_spans", free))))
            .select(*[F.col(n) for n in names], "base_spans", F.col("_spans").alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, LEARNT]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``<email>``; overlaps are cut once."""
    names = F.array(*[F.lit(f"<{k}>") for k in [*KINDS, LEARNT]])
    return _replaced(text, spans, lambda s, v: F.element_at(names, s["kind"] + 1))
