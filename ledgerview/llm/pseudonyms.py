"""Pseudonyms for personal data that keep each value's format.

Card and bank account numbers, social security numbers, phone numbers, IPv4 addresses
and dates are validated and then permuted among the values of their format by a keyed
Feistel network. The same value always gets the same pseudonym, so mentions stay linked
across documents, and two values never share one. Mail addresses, IPv6 addresses and
secret keys have no such range; they get a keyed digest in the same form.

A date counts as the day it names, however it is written. Dates with slashes are read
day first, or month first if only that gives a date; in that order two different days
can get pseudonyms that read alike.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
# A number or word that stands alone has none of these beside it.
START, END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def digest(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the secret key and the parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permuted(number: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``.

    Each round adds a digest of one part to the other within that part's own range.
    As this can be undone, different numbers stay different.
    """

    def moved(part: Column, size: Column, *by: Column) -> Column:
        amount = F.conv(F.substring(digest(key, F.lit(kind), *by), 1, 13), 16, 10).cast("bigint")
        return F.pmod(part + amount, size)

    high, low = high.cast("bigint"), low.cast("bigint")
    start = F.struct(F.call_function("div", number, low).alias("a"), F.pmod(number, low).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, i: once(
            F.struct(moved(s["a"], high, i, F.lit("a"), s["b"]).alias("a"), s["b"].alias("b")),
            lambda t: F.struct(t["a"].alias("a"), moved(t["b"], low, i, F.lit("b"), t["a"]).alias("b")),
        ),
        lambda s: s["a"] * low + s["b"],
    )


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute the digit strings of the same length, up to 18 digits."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.pow(F.lit(10), k).cast("bigint")
    new = permuted(digits.cast("bigint"), power(n - half), power(half), key, kind)
    return F.lpad(new.cast("string"), n, F.lit("0"))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def filled(form: Column, digits: Column) -> Column:
    """The form with its digits replaced in order by the given ones."""
    return F.aggregate(
        F.split(form, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.rlike("[0-9]"),
            F.struct(
                F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")
            ),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"],
    )


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double, less 9 if above 9."""

    def counted(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + once(digit, lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), counted)


def card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which checks the others and is computed anew."""

    def renumbered(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        full = once(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return once(full, lambda d: filled(value, d))

    return once(digits_of(value), lambda d: F.when(luhn_sum(d) % 10 == 0, renumbered(d)).otherwise(value))


def social_security(value: Column, key: str) -> Column:
    """Permute among the areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999."""
    area, group, serial = (F.substring(value, a, n).cast("bigint") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    block = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        return F.concat_ws(
            "-",
            F.lpad((place + F.when(place >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
            F.lpad((F.floor(n / 9999) % 99 + 1).cast("string"), 2, "0"),
            F.lpad((n % 9999 + 1).cast("string"), 4, "0"),
        )

    new = permuted(block * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key, "social security")
    return F.when(valid, once(new, written)).otherwise(value)


def phone(value: Column, key: str) -> Column:
    """Permute the digits after the country code, if there is one, of numbers with 8 to 15 digits."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    new = once(permuted_digits(digits_of(rest), key, "phone"), lambda d: F.concat(code, filled(rest, d)))
    return F.when(F.length(digits_of(value)).between(8, 15), new).otherwise(value)


def ip_address(value: Column, key: str) -> Column:
    """Permute among all IPv4 addresses."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint"))
    new = permuted(number, F.lit(65536), F.lit(65536), key, "address")
    return once(new, lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def ipv6_address(value: Column, key: str) -> Column:
    """A keyed digest within the range for documentation, as eight groups."""
    groups = F.regexp_replace(F.substring(digest(key, F.lit("address"), F.lower(value)), 1, 24), "(.{4})(?=.)", "$1:")
    parts = F.size(F.split(value, ":+"))
    valid = F.when(F.instr(value, "::") > 0, parts < 8).otherwise(parts == 8)
    return F.when(valid, F.concat(F.lit("2001:db8:"), groups)).otherwise(value)


def remainder_97(text: Column) -> Column:
    """The remainder by which bank account numbers are checked; letters count as 10 to 35."""
    return F.aggregate(
        F.split(text, ""),
        F.lit(0),
        lambda n, c: F.when(c >= "A", n * 100 + F.ascii(c) - 55).otherwise(n * 10 + F.ascii(c) - 48) % 97,
    )


def bank_account(value: Column, key: str) -> Column:
    """Permute the last 18 digits of an international account number and compute its check digits anew."""
    plain = lambda form: F.replace(form, F.lit(" "), F.lit(""))
    body = lambda form: F.substring(plain(form), F.lit(5), F.length(form))
    country = F.substring(value, 1, 2)

    def renumbered(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - 18, F.lit(2))
        last = permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key, "bank account")
        return once(F.concat(F.substring(digits, F.lit(1), kept), last), lambda d: filled(value, d))

    def checked(new: Column) -> Column:
        check = F.lpad((98 - remainder_97(F.concat(body(new), country, F.lit("00")))).cast("string"), 2, "0")
        return F.concat(country, check, F.substring(new, F.lit(5), F.length(new)))

    valid = remainder_97(F.concat(body(value), F.substring(value, 1, 4))) == 1
    return F.when(valid, once(once(digits_of(value), renumbered), checked)).otherwise(value)


def date(*forms: str) -> Callable[[Column, str], Column]:
    """Permute among the 73,049 days of 1900 to 2099, in the first form that fits; impossible dates stay."""

    def change(value: Column, key: str) -> Column:
        start = F.to_date(F.lit("1900-01-01"))

        def written(form: str) -> Column:
            day = F.try_to_timestamp(value, F.lit(form)).cast("date")
            new = permuted(F.datediff(day, start).cast("bigint"), F.lit(4297), F.lit(17), key, "date")
            return F.date_format(F.date_add(start, new.cast("int")), form)

        return F.coalesce(*map(written, forms), value)

    return change


def mail(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(digest(key, F.lit("mail"), F.lower(value)), 1, 16), F.lit("@example.org"))


def access_key(value: Column, key: str) -> Column:
    return F.concat(F.substring(value, 1, 4), F.upper(F.substring(digest(key, F.lit("access key"), value), 1, 16)))


def secret(value: Column, key: str) -> Column:
    """Replace what follows the equals sign or colon, in the same length up to 64 characters."""
    lead = F.regexp_extract(value, r"""^["']?\s*[=:]\s*["']?""", 0)
    body = F.substring(value, F.length(lead) + 1, F.length(value))
    return F.concat(lead, F.substring(digest(key, F.lit("secret"), body), F.lit(1), F.length(body)))


class Kind(NamedTuple):
    """How values are found in a text, how a found one is told from other kinds, and its change."""

    pattern: str
    shape: str
    change: Callable[[Column, str], Column]


OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
KINDS = (
    Kind(r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", "@", mail),
    Kind(START + r"A[KS]IA[A-Z0-9]{16}" + END, r"^A[KS]IA", access_key),
    Kind(
        r"""(?<=[Pp]assword|PASSWORD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|api_key|API_KEY)["']?\s{0,3}[=:]\s{0,3}["']?"""
        r"(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{12,}",
        r"""^["']?\s*[=:]""",
        secret,
    ),
    Kind(START + r"(?:19|20)\d\d-[01]\d-[0-3]\d" + rf"(?:(?=T\d\d:)|{END})", r"^\d{4}-\d\d-", date("yyyy-MM-dd")),
    Kind(START + r"[0-3]\d/[0-3]\d/(?:19|20)\d\d" + END, r"^\d\d/\d\d/", date("dd/MM/yyyy", "MM/dd/yyyy")),
    Kind(START + r"[0-3]?\d/[0-3]?\d/(?:19|20)\d\d" + END, r"^\d\d?/\d\d?/", date("d/M/yyyy", "M/d/yyyy")),
    Kind(START + r"[0-3]\d\.[01]\d\.(?:19|20)\d\d" + END, r"^\d\d\.\d\d\.\d{4}$", date("dd.MM.yyyy")),
    Kind(
        r"(?<![\w:.])(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})(?:::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:])",
        "^[0-9A-Fa-f]{4}:",
        ipv6_address,
    ),
    Kind(
        START + r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?" + END,
        r"^[A-Z]{2}\d\d",
        bank_account,
    ),
    Kind(r"(?<![\w.+(-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}" + END, r"^\(?\d{3}\)?[ -]?\d{3}-\d{4}$", phone),
    Kind(START + rf"{OCTET}(?:\.{OCTET}){{3}}" + END, r"\.", ip_address),
    Kind(START + r"\d{3}-\d\d-\d{4}" + END, r"^\d{3}-\d\d-\d{4}$", social_security),
    Kind(r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{2,4}\))?(?:[ .-]?\d{2,4}){2,5}" + END, r"^\+", phone),
    Kind(START + r"\d(?:[ -]?\d){12,18}" + END, r"^\d", card),
)


def pseudonymised(text: Column, key: str) -> Column:
    """The text with every personal value replaced; null stays null.

    Found values are set apart by marks and the text is split there, so every
    second part is a value. A mark that the text holds itself is escaped meanwhile.
    """
    mark, escaped, cut = "\x01", "\x01\x02", "\x01\x03"

    def replaced(value: Column) -> Column:
        new = F.when(F.lit(False), value)
        for kind in KINDS:
            new = new.when(value.rlike(kind.shape), kind.change(value, key))
        return new.otherwise(value)

    pattern = "|".join(kind.pattern for kind in KINDS)
    found = F.regexp_replace(F.replace(text, F.lit(mark), F.lit(escaped)), pattern, f"{cut}$0{cut}")
    parts = F.transform(F.split(found, cut), lambda part, i: F.when(i % 2 == 1, replaced(part)).otherwise(part))
    changed = F.replace(F.array_join(parts, ""), F.lit(escaped), F.lit(mark))
    return F.when(text.rlike("[0-9@]"), changed).otherwise(text)


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """All rows and columns of a table, with the personal data in one text column replaced.

    ``key`` is secret: who knows it can recompute the pseudonym of a guessed value.
    Null and empty texts stay as they are.
    """
    return documents.withColumn(column, pseudonymised(F.col(column), key))
