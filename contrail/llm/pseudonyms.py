"""Format-preserving pseudonyms for personal data in texts.

Card, phone and social-security numbers, network addresses, dates, e-mail names and credentials are replaced by other
values of the same format.  The replacement is a keyed permutation (a Feistel network), so equal values get equal
pseudonyms in all documents, different values get different ones, and only the holder of the key can go back.  Digit
runs that fail their check (card numbers by check digit, addresses by range, dates by calendar) are left alone.

Everything is a column expression; no Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

#: Patterns of the kinds, tried in this order at each place of a text.
PATTERNS = {
    "credential": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
                  r"|(?i:(?<![a-z0-9])(?:password|passwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}\"?(?=[^\s\"]*[0-9])[^\s\"]{8,200})",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,24}",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[/.-][0-9])",
    "social": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])",
    "phone": r"(?<![0-9+])(?:\+[1-9][0-9]{0,2}(?:[ .()-]{0,2}[0-9]{2,4}){2,5}"
             r"|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9]|-[0-9])",
    "card": r"(?<![0-9.-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]|[.-][0-9])",
}
#: Cards as they are usually written, at any group of a longer run of digits.
CARD_IN_RUN = (r"(?<![0-9])(?=((?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9]))"
               r"[0-9]")
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every match has a digit in this neighbourhood or one of these words; texts without any are passed over.
HINT = r"[0-9@]|(?i:password|passwd|secret|token|api_key)"
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}
#: Dates move within the 73,049 days (319 x 229) from this one to the end of 2099.
FIRST_DAY, DAYS = "1900-01-01", (319, 229)
ROUNDS = 6


def round_value(key: str, kind: str, number: Column, value: Column) -> Column:
    """A keyed pseudorandom number below 2**60 for a round of the network."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``."""
    def step(s: Column, r: Column) -> Column:
        size = F.when(r % 2 == 0, high).otherwise(low)
        return F.struct(s["y"].alias("x"), ((s["x"] + round_value(key, kind, r, s["y"])) % size).alias("y"))

    start = F.struct(F.call_function("div", value, low).cast("long").alias("x"), (value % low).cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["x"] * low + s["y"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Up to 18 digits become as many others."""
    n = F.length(digits)
    power = lambda k: F.pow(F.lit(10.0), k).cast("long")
    low = F.floor(n / 2)
    return F.lpad(permute(digits.cast("long"), power(n - low), power(low), key, kind).cast("string"), n, F.lit("0"))


def permute_letters(text: Column, key: str, kind: str) -> Column:
    """Each half shifts the other's letters and digits in turn; case, digits and other signs keep their places."""
    half = F.floor(F.length(text) / 2).cast("int")

    def shift(part: Column, by: Column) -> Column:
        def moved(i: Column) -> Column:
            sign = part.substr(i, F.lit(1))
            step = F.conv(by.substr((i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, n: F.char((F.ascii(sign) - first + step) % n + first)
            return (F.when(sign.rlike("[a-z]"), turn(97, 26)).when(sign.rlike("[A-Z]"), turn(65, 26))
                    .when(sign.rlike("[0-9]"), turn(48, 10)).otherwise(sign))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), moved), "")

    def step(s: Column, r: Column) -> Column:
        by = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), r.cast("string"), s["y"]), 256)
        return F.struct(s["y"].alias("x"), shift(s["x"], by).alias("y"))

    start = F.struct(text.substr(F.lit(1), half).alias("x"), text.substr(half + 1, F.length(text)).alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["x"], s["y"]))


def refit(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order."""
    def sign(i: Column) -> Column:
        own = match.substr(i, F.lit(1))
        count = F.length(F.regexp_replace(match.substr(F.lit(1), i), "[^0-9]", ""))
        return F.when(own.rlike("[0-9]"), digits.substr(count, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(match)), sign), "")


def new_credential(m: Column, key: str) -> Column:
    label = F.regexp_extract(m, r"^(?:AKIA|[^=:]*[=:]\s*\"?)", 0)
    return F.concat(label, permute_letters(m.substr(F.length(label) + 1, F.length(m)), key, "credential"))


def new_email(m: Column, key: str) -> Column:
    return F.concat(permute_letters(F.substring_index(m, "@", 1), key, "email"), F.lit("@"),
                    F.substring_index(m, "@", -1))


def new_address(m: Column, key: str) -> Column:
    parts = F.transform(F.split(m, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    new = permute(value, F.lit(65536), F.lit(65536), key, "address")
    written = F.concat_ws(".", *[F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda x: x <= 255), written).otherwise(m)


def new_date(m: Column, key: str) -> Column:
    first, out = F.to_date(F.lit(FIRST_DAY)), m
    for sign, form in DATE_FORMATS.items():
        days = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), first)
        new = permute(days, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
        out = F.when(F.contains(m, F.lit(sign)) & days.between(0, DAYS[0] * DAYS[1] - 1),
                     F.date_format(F.date_add(first, new.cast("int")), form)).otherwise(out)
    return out


def new_social(m: Column, key: str) -> Column:
    area, group, serial = (F.split(m, "-")[i].cast("long") for i in range(3))
    place = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    new = permute(place, F.lit(898 * 99), F.lit(9999), key, "social")
    area = F.floor(new / (99 * 9999)) + 1
    return F.format_string("%03d-%02d-%04d", area + (area >= 666).cast("long"), F.floor(new / 9999) % 99 + 1,
                           new % 9999 + 1)


def new_phone(m: Column, key: str) -> Column:
    """The last ten digits change, so a number is linked with and without its country code."""
    digits = F.regexp_replace(m, "[^0-9]", "")
    code = F.greatest(F.length(digits) - 10, F.lit(0))
    return refit(m, F.concat(digits.substr(F.lit(1), code),
                             permute_digits(digits.substr(code + 1, F.lit(10)), key, "phone")))


def new_card(m: Column, key: str) -> Column:
    """The first digit stays, as it names the network; the last is made to fit again.

    If the whole run of digits is no card, one may stand in it next to other numbers, such as its expiry date or
    security code; those stay."""
    fits = lambda number: F.call_function("luhn_check", number)
    only_digits = lambda x: F.regexp_replace(x, "[^0-9]", "")

    def renewed(card: Column) -> Column:
        digits = only_digits(card)
        body = F.concat(digits.substr(F.lit(1), F.lit(1)),
                        permute_digits(digits.substr(F.lit(2), F.length(digits) - 2), key, "card"))
        fitting = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                           fits)
        return refit(card, F.element_at(fitting, 1))

    shorter = [F.regexp_replace(m, rf"(?:[ -][0-9]+){{{n}}}$", "") for n in (1, 2)]
    runs = F.concat(F.array(m), F.regexp_extract_all(m, F.lit(CARD_IN_RUN), F.lit(1)), F.array(*shorter))
    cards = F.filter(runs, lambda x: (F.length(only_digits(x)) >= 13) & fits(only_digits(x)))
    return F.coalesce(F.get(F.transform(F.slice(cards, 1, 1), lambda x: F.replace(m, x, renewed(x))), F.lit(0)), m)


MAKERS: dict[str, Callable[[Column, str], Column]] = {
    "credential": new_credential, "email": new_email, "address": new_address, "date": new_date,
    "social": new_social, "phone": new_phone, "card": new_card}


def pseudonym(match: Column, key: str) -> Column:
    """The replacement of one match of ``ANY``; the match itself if it is not valid."""
    new = match
    for kind in reversed(MAKERS):
        new = F.when(match.rlike(f"^(?:{PATTERNS[kind]})$"), MAKERS[kind](match, key)).otherwise(new)
    return new


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Columns ``doc`` (the row of ``docs`` with its new ``text``) and ``n_replaced``.

    ``key`` must stay secret, and the same, for as long as documents are to be linked.  Null texts stay null, and texts
    without personal data stay as they are.  Equal rows get equal results, and an empty table gives an empty table."""
    rows = docs.select(F.struct("*").alias("doc"), F.when(F.col("text").rlike(HINT), F.col("text")).alias("hinted"))
    found = rows.withColumn("found", F.regexp_extract_all("hinted", F.lit(ANY), F.lit(0)))
    named = found.withColumn("new", F.when(F.size("found") > 0, F.transform("found", lambda m: pseudonym(m, key))))
    pieces = F.zip_with(F.split("hinted", ANY), "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return named.select(
        F.col("doc").withField("text", F.when(F.col("new").isNull(), F.col("doc.text"))
                               .otherwise(F.array_join(pieces, ""))).alias("doc"),
        F.when(F.col("new").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))


def pii_pseudonyms(spark: SparkSession, data_dir: str, key: str = "contrail") -> DataFrame:
    """Every stored document with its personal data replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key).select("doc.doc_id", "n_replaced", "doc.text")
