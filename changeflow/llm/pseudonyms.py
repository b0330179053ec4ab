"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each validated value is turned into a short list of digits in mixed radices, for
example the days and years of a date or the digits of a card number, and permuted
by a keyed Feistel network over those digits. The result is a valid value of the
same format. Equal values get equal pseudonyms in every document, different values
different ones, and who holds the key can reverse them. Phone numbers stay linked however
they are spaced; a date written month first is linked to others written so. Everything runs as column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import unused_name

ROUNDS = 8

#: What may be personal; each match is then validated by its kind.
KINDS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]*+@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+",
    "key": r"\b(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}\b",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "month_first": r"(?<!\d)(?<!\d[./-])(?:0?[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01])/\d{4}(?!\d)",
    "date": r"(?<!\d)(?<!\d[./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
#: Any of them. Words without a digit or sign inside are passed over at their first letter.
ANY = (r"(?<![\p{L}\p{M}\p{N}])(?=[(+]?[\p{L}\p{M}]*+(?:[0-9_%+@-]|\.[\p{L}\p{N}_]))(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")")

#: Digits and letters that an e-mail name may hold, in the order they are permuted.
ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Days in 400 years of the Gregorian calendar, as the product of the two radices that number them.
DATE_RADICES = (189, 773)
FIRST_DAY = "1700-01-01"
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "d/M/yyyy", "d.M.yyyy")
MONTH_FIRST_FORMATS = ("MM/dd/yyyy", "M/d/yyyy")
#: Permutations after which a date written month first has found a day after the 12th, but for one in 10**12.
MOST_TURNS = 30
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2}(?=\D))"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def permute(digits: Column, radices: Column, key: str, kind: Column) -> Column:
    """Keyed permutation of an array of digits, each below the radix at its place.

    Rounds alternate between the even and the odd places: one half is shifted, modulo
    its radices, by numbers derived from the key and the other half.
    """
    def shifted(state: Column, turn: Column, sizes: Column) -> Column:
        other = F.concat_ws(",", F.transform(F.filter(state, lambda _, i: i % 2 != turn % 2), lambda x: x.cast("string")))
        secret = F.sha2(F.concat_ws("/", F.lit(key), kind, turn.cast("string"), F.size(state).cast("string"), other), 256)
        return once(secret, lambda s: F.transform(state, lambda x, i: F.when(
            i % 2 == turn % 2,
            F.pmod(x + F.conv(F.substr(s, (i / 2).cast("int") % 8 * 8 + 1, F.lit(8)), 16, 10).cast("bigint"), F.get(sizes, i)))
            .otherwise(x)))

    return once(F.struct(digits.alias("d"), radices.alias("r")), lambda v: F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), v["d"], lambda state, turn: shifted(state, turn, v["r"])))


def _digits(text: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(text, r"\D", ""), ""), lambda c: c.cast("bigint"))


def _refill(text: Column, pattern: str, values: Column) -> Column:
    """`text` with its characters that match `pattern` replaced, in order, by `values`."""
    return once(values, lambda new: F.concat_ws("", F.transform(
        F.split(text, pattern), lambda p, i: F.concat(p, F.coalesce(F.get(new, i), F.lit(""))))))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of an array of digits whose last one is the check digit."""
    size = F.size(digits)
    return F.aggregate(F.transform(digits, lambda d, i: F.when((size - i) % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)),
                       F.lit(0).cast("bigint"), lambda a, d: a + d)


def _bigints(*values: int) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def _strings(digits: Column) -> Column:
    return F.transform(digits, lambda d: d.cast("string"))


def _signs(pattern: str) -> Callable[[Column], Column]:
    """Digits of the letters and digits that match `pattern`, by their place in `ALPHANUMERIC`."""
    return lambda v: F.transform(F.regexp_extract_all(v, F.lit(f"({pattern})"), F.lit(1)),
                                 lambda c: (F.instr(F.lit(ALPHANUMERIC), c) - 1).cast("bigint"))


def _letters(new: Column) -> Column:
    return F.transform(new, lambda d: F.substr(F.lit(ALPHANUMERIC), d.cast("int") + 1, F.lit(1)))


def _with_check_digit(body: Column) -> Column:
    return F.concat(body, F.array(F.pmod(-luhn_sum(F.concat(body, _bigints(0))), F.lit(10))))


def _country(v: Column) -> Column:
    return F.regexp_extract(v, CALLING_CODE, 0)


def _name(v: Column) -> Column:
    """The name of an e-mail address in lower case; one with letters beyond a-z is written in percent codes."""
    return once(F.lower(F.substring_index(v, "@", 1)), lambda n: F.when(n.rlike("[^0-9a-z._+-]"), F.lower(F.url_encode(n))).otherwise(n))


def _after(v: Column, start: Column) -> Column:
    return F.substr(v, F.length(start) + 1)


def _day(formats: tuple[str, ...]) -> Callable[[Column], Column]:
    """The digits of a date that is valid in one of `formats`: its days since `FIRST_DAY`."""
    def digits(v: Column) -> Column:
        parsed = F.coalesce(*[F.try_to_timestamp(v, F.lit(form)) for form in formats]).cast("date")
        return once(F.datediff(parsed, F.lit(FIRST_DAY).cast("date")).cast("bigint"), lambda d: F.when(
            (d >= 0) & (d < DATE_RADICES[0] * DATE_RADICES[1]), F.array(d % DATE_RADICES[0], F.floor(d / DATE_RADICES[0]))))
    return digits


def _date(new: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), (new[1] * DATE_RADICES[0] + new[0]).cast("int"))


def _date_like(formats: tuple[str, ...]) -> Callable[[Column, Column], Column]:
    return lambda v, new: F.coalesce(*[F.when(F.try_to_timestamp(v, F.lit(form)).isNotNull(), F.date_format(_date(new), form)) for form in formats])


def _key_like(v: Column, new: Column) -> Column:
    """The new key in the case of the old one; with both cases in it, each place keeps its own."""
    upper_only = v.rlike("[A-F]") & ~v.rlike("[a-f]")
    return F.concat_ws("", F.transform(_letters(new), lambda c, i: F.when(
        upper_only | F.substr(v, i + 1, F.lit(1)).rlike("[A-F]"), F.upper(c)).otherwise(c)))


def _social(v: Column) -> Column:
    """Area, group and serial number, each counted from 0 over its valid values."""
    area, group, serial = (F.substr(v, F.lit(a), F.lit(n)).cast("bigint") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    return F.when(valid, F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1))


#: By kind: the digits of a valid value (null for others), their radices (one for all, or one each)
#: and the text made from the value and its permuted digits.
FORMS: dict[str, tuple[Callable[[Column], Column], int | tuple[int, ...], Callable[[Column, Column], Column]]] = {
    "email": (lambda v: _signs("[0-9a-z]")(_name(v)), 36, lambda v, new: F.concat(
        _refill(_name(v), "[0-9a-z]", _letters(new)), _after(v, F.substring_index(v, "@", 1)))),
    "key": (lambda v: _signs("[0-9a-f]")(F.lower(v)), 16, _key_like),
    "address": (lambda v: once(F.transform(F.split(v, r"\."), lambda x: x.cast("bigint")), lambda d: F.when(F.array_max(d) < 256, d)),
                256, lambda v, new: F.concat_ws(".", _strings(new))),
    "month_first": (_day(MONTH_FIRST_FORMATS), DATE_RADICES, _date_like(MONTH_FIRST_FORMATS)),
    "date": (_day(DATE_FORMATS), DATE_RADICES, _date_like(DATE_FORMATS)),
    "phone": (lambda v: _digits(_after(v, _country(v))), 10,
              lambda v, new: F.concat(_country(v), _refill(_after(v, _country(v)), r"\d", _strings(new)))),
    "social": (_social, (898, 99, 9999), lambda v, new: F.format_string(
        "%03d-%02d-%04d", new[0] + F.when(new[0] > 664, 2).otherwise(1), new[1] + 1, new[2] + 1)),
    "card": (lambda v: once(_digits(v), lambda d: F.when(luhn_sum(d) % 10 == 0, F.slice(d, 1, F.size(d) - 1))), 10,
             lambda v, new: _refill(v, r"\d", _strings(_with_check_digit(new)))),
}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself when it fails its kind's validation."""
    def by_kind(kind: Column, of: Callable[[str], Column]) -> Column:
        return F.coalesce(*[F.when(kind == name, of(name)) for name in FORMS])

    def radices(name: str, size: Column) -> Column:
        each = FORMS[name][1]
        return _bigints(*each) if isinstance(each, tuple) else F.array_repeat(F.lit(each).cast("bigint"), size)

    kind = F.coalesce(*[F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in KINDS.items()])

    def replaced(v: Column) -> Column:
        # A date written month first needs a day after the 12th, or it would read as another date written day first.
        month_first = v["kind"] == "month_first"
        new = F.aggregate(
            F.sequence(F.lit(1), F.when(month_first, MOST_TURNS).otherwise(1)), v["digits"],
            lambda digits, turn: F.when((turn > 1) & (F.dayofmonth(_date(digits)) > 12), digits).otherwise(
                permute(digits, by_kind(v["kind"], lambda name: radices(name, F.size(v["digits"]))), key, v["kind"])))
        return F.when(v["digits"].isNull(), v["value"]).otherwise(
            once(new, lambda digits: by_kind(v["kind"], lambda name: FORMS[name][2](v["value"], digits))))

    return once(kind, lambda k: once(F.struct(
        value.alias("value"), k.alias("kind"), by_kind(k, lambda name: FORMS[name][0](value)).alias("digits")), replaced))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """All rows of `documents` with personal values in `text` replaced, and `replaced_values`, their number.

    Handles e-mail names, long hexadecimal keys, IP addresses, dates, phone numbers, social
    security numbers and payment cards (Luhn-checked). Text around them stays as it is; null
    and empty texts give 0, and an empty table gives an empty one. A text is handled whole in one task, however
    long. A column named `replaced_values` is replaced; all others are kept.
    """
    names = [c for c in documents.columns if c != "replaced_values"]
    text = F.col("text")
    new = once(F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)), lambda found: F.transform(
        found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    filled = once(new, lambda values: F.struct(
        F.concat_ws("", F.transform(F.split(text, ANY), lambda part, i: F.concat(part, F.coalesce(F.get(values, i)["new"], F.lit(""))))).alias("text"),
        F.size(F.filter(values, lambda v: v["old"] != v["new"])).alias("count")))
    result = F.when(text.rlike(ANY), filled).otherwise(F.struct(text.alias("text"), F.lit(0).alias("count")))
    made = unused_name(documents, "result")
    marked = documents.select(*[c for c in names if c != "text"], result.alias(made))
    return marked.select(*[F.col(made)["text"].alias("text") if c == "text" else F.col(c) for c in names],
                         F.col(made)["count"].alias("replaced_values"))
