"""Format-preserving pseudonyms for personal data.

Card and account numbers, phone numbers, social security numbers, IP addresses and dates are
mapped by a keyed Feistel network to other values of the same format: as many digits in the same
places, a valid check digit where there was one, a real calendar date. The network is a
permutation, so different values stay different and equal values stay linked across documents,
while the original can only be recovered with the key. E-mail addresses get a keyed digest as
their local part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import let
from leadforge.session import read_table

ROUNDS = 10
# For trying the job out; pass a secret of your own for data that leaves your hands.
SAMPLE_KEY = "not a secret"

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
DATE = (
    r"(?<![\p{L}\p{N}.-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2})(?![\p{L}\p{N}-])"
)
PHONE = (
    r"(?<![\p{L}\p{N}+])(?:\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ -]?[0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}"
    r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\p{L}\p{N}])"
)
NUMBER = (
    r"(?<![\p{L}\p{N}])(?:[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\p{L}\p{N}])"
)
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, NUMBER))

# 1904 to 2099 are 49 spans of four years: 147 times 487 days.
FIRST_DATE, DATE_SIZES = "1904-01-01", (147, 487)


def long_value(text: Column) -> Column:
    return text.cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, use: str) -> Column:
    """Keyed permutation of the pairs (left, right) below the two sizes."""

    def draw(turn: Column, value: Column) -> Column:
        mixed = F.concat_ws("|", F.lit(key), F.lit(use), left_size, right_size, turn, value)
        return long_value(F.conv(F.substring(F.sha2(mixed, 256), 1, 15), 16, 10))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.alias("left"), right.alias("right")),
        lambda pair, turn: F.when(
            turn % 2 == 0,
            F.struct(((pair.left + draw(turn, pair.right)) % left_size).alias("left"), pair.right.alias("right")),
        ).otherwise(
            F.struct(pair.left.alias("left"), ((pair.right + draw(turn, pair.left)) % right_size).alias("right"))
        ),
    )


def permuted_digits(digits: Column, key: str, use: str) -> Column:
    """Keyed permutation of the digit strings of one length (2 to 30 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: long_value(F.rpad(F.lit("1"), n + 1, "0"))
    return let(
        feistel(long_value(F.substring(digits, F.lit(1), half)), long_value(F.substring(digits, half + 1, rest)),
                size(half), size(rest), key, use),
        lambda pair: F.concat(
            F.lpad(pair.left.cast("string"), half, "0"), F.lpad(pair.right.cast("string"), rest, "0")
        ),
    )


def check_digit(payload: Column) -> Column:
    """Luhn check digit of a digit string."""
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), lambda d, i: let(
            d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
            lambda n: F.when(n > 9, n - 9).otherwise(n),
        )),
        F.lit(0), lambda total, n: total + n,
    )
    return ((10 - total % 10) % 10).cast("string")


def number_pseudonym(digits: Column, key: str) -> Column:
    """Another number of as many digits, with a valid check digit if the number had one."""
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    checked = F.right(digits, F.lit(1)) == check_digit(payload)
    return F.when(
        checked, let(permuted_digits(payload, key, "checked"), lambda p: F.concat(p, check_digit(p)))
    ).otherwise(permuted_digits(digits, key, "number"))


def with_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order by ``digits``."""
    return F.aggregate(
        F.split(template, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(done.text, F.substring(digits, done.next, F.lit(1))).alias("text"), (done.next + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done.text, c).alias("text"), done.next.alias("next"))),
        lambda done: done.text,
    )


def address_pseudonym(address: Column, key: str) -> Column:
    octet = lambda i: long_value(F.split_part(address, F.lit("."), F.lit(i)))
    size = F.lit(1 << 16).cast("long")
    return let(
        feistel(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), size, size, key, "address"),
        lambda pair: F.concat_ws(
            ".", *[part for half in (pair.left, pair.right) for part in (F.floor(half / 256), half % 256)]
        ),
    )


def date_pseudonym(text: Column, key: str) -> Column:
    """Another date in the same format; texts that are no date from 1904 on stay as they are."""
    iso = F.substring(text, 5, 1) == "-"
    day = F.when(iso, F.try_to_date(text, "yyyy-MM-dd")).otherwise(F.try_to_date(text, "dd.MM.yyyy"))
    first = F.to_date(F.lit(FIRST_DATE))
    left_size, right_size = (F.lit(n).cast("long") for n in DATE_SIZES)
    place = F.datediff(day, first).cast("long")
    moved = let(
        feistel(F.floor(place / right_size), place % right_size, left_size, right_size, key, "date"),
        lambda pair: F.date_add(first, (pair.left * right_size + pair.right).cast("int")),
    )
    written = F.when(iso, F.date_format(moved, "yyyy-MM-dd")).otherwise(F.date_format(moved, "dd.MM.yyyy"))
    return F.when(place >= 0, written).otherwise(text)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a string that matches ``PERSONAL``."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    plus = found.startswith("+")
    country = F.when(plus, F.length(F.regexp_extract(found, r"^\+([0-9]{1,3})(?![0-9])", 1))).otherwise(0)
    phone = F.concat(
        F.substring(digits, F.lit(1), country),
        permuted_digits(F.substring(digits, country + 1, F.length(digits)), key, "phone"),
    )
    email = F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256), 1, 12), F.lit("@example.org"))
    return (
        F.when(F.contains(found, F.lit("@")), email)
        .when(found.rlike(rf"^(?:{ADDRESS})$"), address_pseudonym(found, key))
        .when(found.rlike(rf"^(?:{DATE})$"), date_pseudonym(found, key))
        .when(plus | (F.length(digits) < 13), with_digits(found, phone))
        .otherwise(with_digits(found, number_pseudonym(digits, key)))
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_pseudonyms`` per row.

    Only ``text`` is read and changed; a column already named n_pseudonyms is replaced. NULL texts
    stay NULL with no pseudonyms. Repeated rows get equal results; an empty table stays empty.
    """
    pattern = F.lit(PERSONAL)
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", pattern, F.lit(0)))
    between = F.split("text", PERSONAL, -1)
    replaced = F.array_join(
        F.zip_with(between, F.col("_found"), lambda text, match: F.concat(
            text, F.when(match.isNotNull(), pseudonym(match, key)).otherwise("")
        )),
        "",
    )
    kept = [c for c in documents.columns if c.lower() not in ("n_pseudonyms", "_found")]
    counted = F.coalesce(F.size("_found"), F.lit(0))
    return documents.select(*kept, found.alias("_found")).select(
        *[F.when(counted > 0, replaced).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in kept],
        counted.cast("long").alias("n_pseudonyms"),
    )


def pseudonymize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data."""
    return pseudonymize(read_table(spark, data_dir, "documents"), SAMPLE_KEY)
