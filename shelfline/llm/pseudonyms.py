"""Format-preserving pseudonyms for personal numbers and dates, in Spark expressions only.

A Feistel network keyed with a secret permutes the values of a format: a valid
card number becomes another valid card number, a date another date. The same
value always gets the same pseudonym, so records stay linked across documents,
and two values never share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import spare

ROUNDS = 8

_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d)"
#: Country calling codes of one and two digits; all others have three.
_COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: Countries whose numbers all have the same number of digits after the country code.
_NATIONAL_DIGITS = {8: "45|47|65|852", 9: "27|31|33|34|41|48|61|351|380|420", 10: "7|30|44|52|90|91"}
#: The next digit of an international number, with what may stand before it; a date after the number is not part of it.
_NEXT = rf"(?:(?! {_DATE})\)?[ .-]?\(?\d)"
#: An international number has 7 to 15 digits. Where its length is open, a single digit after a blank is not part of it.
_ABROAD = "|".join([rf"\+(?:{codes})(?:[ .-]?\(0\))?{_NEXT}{{{n}}}(?!\d)" for n, codes in _NATIONAL_DIGITS.items()]
                   + [rf"\+\d{_NEXT}{{6,14}}(?!\d)(?<![ .-]\d)"])
#: What may be personal data. Quantifiers are possessive or bounded, so that matching stays linear in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": rf"(?<!\d){_DATE}",
    "phone": r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|" + _ABROAD + r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)",
    "national": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
#: All of them; one look at the next character rules most places out for the numbers.
ANY = PATTERNS["email"] + r"|(?=[\d(+])(?:" + "|".join(p for k, p in PATTERNS.items() if k != "email") + ")"
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")
#: Dates are permuted within spans of 340 * 215 days, about two centuries. One begins on this day; the others, from 1099 to 9905, join it.
FIRST_DAY, DATE_SIDES, DATE_SPANS = "1900-01-01", (340, 215), (-4, 39)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, sides: tuple[Column | int, Column | int], key: str, format_name: str) -> Column:
    """Permute the pairs (left, right) with left below ``sides[0]`` and right below ``sides[1]``; a struct (l, r).

    Rounds add a keyed hash of one side to the other, modulo that side's size.
    """
    p, q = (F.lit(s).cast("long") if isinstance(s, int) else s.cast("long") for s in sides)

    def hashed(turn: Column, x: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(format_name), p, q, turn, x)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s.l + hashed(i, s.r)) % p).alias("l"), s.r.alias("r"))).otherwise(
            F.struct(s.l.alias("l"), ((s.r + hashed(i, s.l)) % q).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permute_digits(digits: Column, key: str, format_name: str) -> Column:
    """Another digit string of the same length (2 to 36)."""

    def permute(h: Column) -> Column:
        tens = [F.rpad(F.lit("1"), F.length(x) + 1, "0").cast("long").alias(n) for n, x in (("p", h.a), ("q", h.b))]
        out = let(F.struct(*tens), lambda t: feistel(h.a, h.b, (t.p, t.q), key, format_name))
        return let(out, lambda s: F.concat(F.lpad(s.l.cast("string"), F.length(h.a), "0"), F.lpad(s.r.cast("string"), F.length(h.b), "0")))

    def halve(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        return F.struct(F.substr(d, F.lit(1), half).alias("a"), F.substr(d, half + 1, F.length(d)).alias("b"))

    return let(let(digits, halve), permute)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` is 1 if the last digit is doubled (a number without its check digit), else 0."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == doubled, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _pour(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def poured(new: Column) -> Column:
        def put(text: Column, i: Column) -> Column:
            c = F.substr(value, i, F.lit(1))
            place = F.length(_digits(F.substr(value, F.lit(1), i)))
            return F.concat(text, F.when(c.between("0", "9"), F.substr(new, place, F.lit(1))).otherwise(c))

        return F.aggregate(F.sequence(F.lit(1), F.length(value)), F.lit(""), put)

    return let(digits, poured)


def _card(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        payload = F.concat(F.substring(digits, 1, 1), permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        full = let(payload, lambda p: F.concat(p, ((10 - luhn_sum(p, 1) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits, 0) % 10 == 0, _pour(value, full))

    return let(_digits(value), renumber)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code, and a zero in brackets after it that is only dialled at home; the rest doesn't depend on the spelling."""

    def renumber(digits: Column) -> Column:
        country = F.when(value.startswith("+"), F.when(digits.rlike(f"^(?:{_COUNTRY})"), F.length(F.regexp_extract(digits, f"^(?:{_COUNTRY})", 0))).otherwise(3)).otherwise(0)
        kept = country + F.when(value.rlike(r"^\+\d{1,3}[ .-]?\(0\)"), 1).otherwise(0)
        return let(kept, lambda k: F.concat(F.substr(digits, F.lit(1), k), permute_digits(F.substr(digits, k + 1, F.length(digits)), key, "phone")))

    return _pour(value, let(_digits(value), renumber))


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "ip")
    out = let(pair, lambda s: F.concat_ws(".", F.shiftright(s.l, 8), s.l % 256, F.shiftright(s.r, 8), s.r % 256))
    return F.when(F.array_max(part) < 256, out)


def _date(value: Column, key: str) -> Column:
    p, q = DATE_SIDES
    first = F.lit(FIRST_DAY).cast("date")
    readings = F.array(*[F.struct(F.date_diff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first).alias("day"), F.lit(i).alias("form"))
                         for i, form in enumerate(DATE_FORMATS)])

    def move(x: Column) -> Column:
        day = F.pmod(x.day, F.lit(p * q))
        new = let(feistel(F.floor(day / q), day % q, DATE_SIDES, key, "date"), lambda s: F.date_add(first, (x.day - day + s.l * q + s.r).cast("int")))
        return let(new, lambda d: F.array(*[F.date_format(d, form) for form in DATE_FORMATS]))[x.form]

    return F.get(F.transform(F.filter(readings, lambda x: x.day.between(DATE_SPANS[0] * p * q, (DATE_SPANS[1] + 1) * p * q - 1)), move), F.lit(0))


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.com"))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in whole texts; append ``replaced``, the kinds found, in order, as an array.

    Numbers count only if valid: card numbers by check digit, IP addresses by
    range, dates by calendar (day first where both readings are possible).
    Card numbers keep their first digit and phone numbers their country code.
    E-mail addresses become tokens of a keyed hash, as they have no fixed
    format to permute. Punctuation and spacing stay. Null texts stay null with an
    empty array; texts without personal data stay as they are. A column named
    ``replaced`` is overwritten. ``key`` is a secret: whoever has it can undo the
    permutations.
    """
    makers = {"email": _email, "ip": _ip, "date": _date, "phone": _phone, "national": lambda v, k: _pour(v, permute_digits(_digits(v), k, "national")), "card": _card}

    def convert(value: Column) -> Column:
        made = [F.struct(F.lit(kind).alias("kind"), F.when(value.rlike(rf"\A(?:{PATTERNS[kind]})\z"), make(value, key)).alias("value"))
                for kind, make in makers.items()]
        kept = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("value"))
        return F.filter(F.array(*made, kept), lambda m: m.value.isNotNull())[0]

    text = F.col(text_col)
    gaps = F.split(text, ANY, -1)

    def assemble(found: Column) -> Column:
        new = F.concat(F.transform(found, lambda x: x.value), F.array(F.lit("")))
        whole = F.array_join(F.flatten(F.zip_with(gaps, new, lambda gap, value: F.array(gap, value))), "")
        return F.struct(whole.alias("text"), F.array_compact(F.transform(found, lambda x: x.kind)).alias("kinds"))

    # Every pattern needs a digit or an @, which is cheap to look for.
    matches = F.when(text.rlike("[@0-9]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    done = let(matches, lambda m: F.when(F.size(m) > 0, let(F.transform(m, convert), assemble)))
    out, = spare([*docs.columns, "replaced"], "_done")
    return (docs.drop("replaced").withColumn(out, done)
            .withColumns({text_col: F.coalesce(F.col(out)["text"], text),
                          "replaced": F.coalesce(F.col(out)["kinds"], F.array().cast("array<string>"))}).drop(out))
