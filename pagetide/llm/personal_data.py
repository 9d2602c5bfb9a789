"""Find and mask personal data with SQL functions alone.

A pattern per kind proposes spans, a checksum or range test confirms them, and
words nearby raise the score of the weaker kinds.  Emails, IP addresses, payment
cards and international phone numbers count as soon as their test holds; account
numbers, national ids, local phone numbers and credentials need a high enough score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEEP_AT = 0.5
#: How many characters next to a span are searched for context words.
CONTEXT = 40
#: What may stand between the members of a list, which share their context.
BETWEEN = r"^[^A-Za-z0-9]*(?:(?:and|or)[^A-Za-z0-9]+)?$"


@dataclass(frozen=True)
class Kind:
    """``hint``: a cheap pattern without which a text can't hold the kind. ``context`` adds 0.4 to ``score``.

    Context stands before the span; with ``around`` also after it, or next to another member of the same list.
    """

    name: str
    pattern: str
    hint: str
    test: str = "true"
    score: float = 1.0
    context: str = ""
    around: bool = False


# The patterns take runs possessively and start only where a run does, or where the last match ended (\G): the
# same leftmost matches as without, in linear time.
_BYTE = "(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]))"
_DIGITS = "length(regexp_replace(hit, '[^0-9]', ''))"
_LOCAL = "A-Za-z0-9._%+-"
BASE = [
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
        rf"hit rlike '^{_BYTE}[.]{_BYTE}[.]{_BYTE}[.]{_BYTE}$'",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", f"{_DIGITS} between 12 and 19 and luhn_check(regexp_replace(hit, '[^0-9]', ''))"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", f"{_DIGITS} between 9 and 15"),
]
# ISO 7064 mod 97: the country and check digits go last, letters count from 10 for A, and the remainder is 1.
_MOD_97 = """aggregate(
    split(concat(substr(regexp_replace(hit, ' ', ''), 5), substr(hit, 1, 4)), ''), 0L,
    (sum, c) -> if(c between '0' and '9', sum * 10 + cast(c as int), sum * 100 + ascii(c) - 55) % 97) = 1"""
MORE = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", _MOD_97, 0.9, "iban|account|konto|cuenta|compte"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", "not hit rlike '^(000|666|9..)-'", 0.3, "ssn|social security|tax id|national id", True),
    Kind("local_phone", r"(?<![0-9(+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])", "[0-9][.-][0-9]", "true", 0.3, "phone|tel|call|fax|mobile|cell", True),
    Kind("credential", r"(?<=[=:\x20\"'])[A-Za-z0-9+/_-]{16,}+", "[=:]", "hit rlike '[0-9]'", 0.2, r"(?:password|passwd|pwd|secret|token|api[_-]?key)[\x20\"']*[=:][\x20\"']*$"),
]
KINDS = BASE + MORE

_SPAN = "struct<start: bigint, rank: int, end: bigint>"


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _found(text: str, kind: Kind, rank: int) -> Column:
    """Spans of one kind in order: each match is read together with the gap before it, whose lengths add up to positions."""
    if kind.score < KEEP_AT:
        return _found_by_context(text, kind, rank)
    whole = _quoted(rf"\G((?s:.*?))({kind.pattern})")
    return F.expr(f"""
        if({text} rlike {_quoted(kind.hint)},
          aggregate(
            zip_with(
              regexp_extract_all({text}, {whole}, 1), regexp_extract_all({text}, {whole}, 2),
              (gap, hit) -> named_struct('skip', length(gap), 'size', length(hit),
                                         'valid', {kind.test})),
            named_struct('at', 0L, 'spans', cast(array() as array<{_SPAN}>)),
            (done, m) -> named_struct(
              'at', done.at + m.skip + m.size,
              'spans', if(m.valid,
                concat(done.spans, array(named_struct('start', done.at + m.skip, 'rank', {rank}, 'end', done.at + m.skip + m.size))),
                done.spans)),
            done -> done.spans),
          cast(array() as array<{_SPAN}>))""")


def _found_by_context(text: str, kind: Kind, rank: int) -> Column:
    """Like _found, for a kind that only counts near its context words.

    ``members`` are the spans of the current list, which count once ``near`` tells that one of them has context.
    """
    whole = _quoted(rf"\G((?s:.*?))({kind.pattern})(?=((?s:.{{0,{CONTEXT}}})))")
    words, none = _quoted(kind.context), f"cast(array() as array<{_SPAN}>)"
    after, linked = (f"lower(after) rlike {words}", f"gap rlike {_quoted(BETWEEN)}") if kind.around else ("false", "false")
    return F.expr(f"""
        if({text} rlike {_quoted(kind.hint)},
          aggregate(
            zip_with(
              zip_with(regexp_extract_all({text}, {whole}, 1), regexp_extract_all({text}, {whole}, 3),
                (gap, after) -> named_struct('gap', gap, 'near', {after}, 'linked', {linked})),
              regexp_extract_all({text}, {whole}, 2),
              (m, hit) -> named_struct('gap', m.gap, 'near', m.near, 'linked', m.linked, 'hit', hit, 'valid', {kind.test})),
            named_struct('at', 0L, 'before', '', 'near', false, 'members', {none}, 'spans', {none}),
            (done, m) -> named_struct(
              'at', done.at + length(m.gap) + length(m.hit),
              'before', right(concat(done.before, m.gap, m.hit), {CONTEXT}),
              'near', (m.linked and done.near) or m.near or lower(right(concat(done.before, m.gap), {CONTEXT})) rlike {words},
              'members', concat(if(m.linked, done.members, {none}), if(m.valid, array(named_struct(
                'start', done.at + length(m.gap), 'rank', {rank}, 'end', done.at + length(m.gap) + length(m.hit))), {none})),
              'spans', if(done.near and not m.linked, concat(done.spans, done.members), done.spans)),
            done -> if(done.near, concat(done.spans, done.members), done.spans)),
          {none})""")


def find(documents: DataFrame, text: str = "text", out: str = "found") -> DataFrame:
    """Add the spans of every kind as an array of (start, rank, end), by start and then kind.

    Positions count characters from 0, the end is exclusive, and ``rank`` is the
    kind's place in KINDS.  A null text has no spans.  Spans of different kinds may overlap.
    """
    found = [_found(f"coalesce(`{text}`, '')", kind, rank) for rank, kind in enumerate(KINDS)]
    return documents.withColumn(out, F.sort_array(F.concat(*found)))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def mask(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in capitals, such as ``<EMAIL>``; overlapping spans become one mark.

    Null texts and all other columns stay as they are.
    """
    spans = "__spans"
    names = ", ".join(f"'<{k.name.upper()}>'" for k in KINDS)
    masked = F.expr(f"""
        aggregate({spans}, named_struct('at', 0L, 'out', cast(array() as array<string>)),
          (done, s) -> case
            when s.start >= done.at then named_struct('at', s.end, 'out', concat(done.out, array(
              substr(`{text}`, int(done.at + 1), int(s.start - done.at)), get(array({names}), s.rank))))
            else named_struct('at', greatest(done.at, s.end), 'out', done.out) end,
          done -> concat(array_join(done.out, ''), substr(`{text}`, int(done.at + 1))))""")
    return (
        find(documents, text, spans)
        .withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text)))
        .drop(spans)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the spans of personal data, with counts and a digest of the four kinds that need no context."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    counts = [F.expr(f"cast(size(filter(found, s -> s.rank = {rank})) as long)").alias(f"n_{kind.name}") for rank, kind in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("found")).alias("spans"))
