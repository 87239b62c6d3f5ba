"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms of the same format.

A Feistel network permutes the values of each format among themselves: a valid card number becomes
another valid card number, a date another date of the same hundred years. Equal values get equal
pseudonyms in every document, different values different ones, and only the key leads back. Mail
addresses have no fixed width; 96 bits of a keyed digest replace the part before the ``@``.

Everything is built-in SQL functions; documents are neither shuffled nor sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources.tables import read_table

ROUNDS = 8
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
SOCIAL = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
ANY = "|".join((MAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD))

#: Dates move within blocks of 75 x 487 days, about a hundred years, counted from this day.
FIRST_DAY = "1900-01-01"
DATE_PARTS = (75, 487)
#: Blocks that lie within four-digit years.
DATE_BLOCKS = (-9, 79)
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}


def _div(value: Column, by: Column | int) -> Column:
    return F.call_function("div", value, F.lit(by) if isinstance(by, int) else by)


def _feistel(value: Column, left: Column | int, right: Column | int, key: str, kind: str) -> Column:
    """Keyed permutation of the numbers from 0 to ``left * right - 1``."""
    left, right = (F.lit(n).cast("long") if isinstance(n, int) else n.cast("long") for n in (left, right))
    start = F.struct(
        _div(value, right).alias("x"), F.pmod(value, right).alias("y"), left.alias("m"), right.alias("n")
    )

    def turn(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, state["n"], state["y"]), 256)
        mask = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        changed = F.pmod(state["x"] + F.pmod(mask, state["m"]), state["m"])
        return F.struct(state["y"].alias("x"), changed.alias("y"), state["n"].alias("m"), state["m"].alias("n"))

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, turn, lambda state: state["x"] * right + state["y"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""
    between = F.split(text, "[0-9]", -1)
    return F.array_join(F.zip_with(between, F.split(digits, "", -1), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another number with as many digits (18 at most)."""
    n = F.length(digits)
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    half = (n / 2).cast("int")
    return F.lpad(_feistel(digits.cast("long"), power(half), power(n - half), key, kind).cast("string"), n, "0")


def _luhn_sum(digits: Column) -> Column:
    """Sum in which every second digit from the right counts double, less 9 if over 9."""
    def add(total: Column, digit: Column) -> Column:
        worth = digit["value"] * (digit["place"] % 2 + 1)
        return total + worth - F.when(worth > 9, 9).otherwise(0)

    from_right = F.split(F.reverse(digits), "")
    placed = F.transform(from_right, lambda d, i: F.struct(d.cast("int").alias("value"), i.alias("place")))
    return F.aggregate(placed, F.lit(0), add)


def _card(text: Column, key: str) -> Column:
    """The first digit, which names the network, stays; the last one is the new check digit."""
    digits = _digits(text)
    n = F.length(digits)
    inner = _permuted_digits(digits.substr(F.lit(2), n - 2), key, "card")
    body = F.concat(F.substring(digits, 1, 1), inner)
    check = F.pmod(10 - F.pmod(_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)), F.lit(10))
    return F.when(_luhn_sum(digits) % 10 == 0, _refill(text, F.concat(body, check.cast("string"))))


def _phone(text: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(text, r"^(?:\+?1[ .-])?", 0)
    rest = text.substr(F.length(code) + 1, F.length(text))
    return F.concat(code, _refill(rest, _permuted_digits(_digits(rest), key, "phone")))


def _social(text: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01, serial numbers from 0001."""
    area, group, serial = (F.substring(text, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = F.when(area > 666, area - 2).otherwise(area - 1)
    found = _feistel((rank * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, key, "social")

    def written(value: Column) -> Column:
        high = _div(value, 9999)
        rank = _div(high, 99)
        return F.format_string("%03d-%02d-%04d", F.when(rank >= 665, rank + 2).otherwise(rank + 1), F.pmod(high, F.lit(99)) + 1, F.pmod(value, F.lit(9999)) + 1)

    return F.when(valid, F.element_at(F.transform(F.array(found), written), 1))


def _address(text: Column, key: str) -> Column:
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("long"), lambda a, octet: a * 256 + octet.cast("long"))
    octets = lambda v: F.concat_ws(".", *(F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)))
    return F.element_at(F.transform(F.array(_feistel(number, 65536, 65536, key, "address")), octets), 1)


def _date(text: Column, key: str) -> Column:
    size = DATE_PARTS[0] * DATE_PARTS[1]
    written = F.lit(None).cast("string")
    for mark, layout in DATE_FORMATS.items():
        days = F.datediff(F.try_to_date(text, layout), F.lit(FIRST_DAY).cast("date")).cast("long")
        block = F.floor(days / size)
        moved = block * size + _feistel(F.pmod(days, F.lit(size)), *DATE_PARTS, key, "date")
        date = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), layout)
        written = F.when(F.contains(text, F.lit(mark)), F.when(block.between(*DATE_BLOCKS), date)).otherwise(written)
    return written


def _mail(text: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(text)), 256), 1, 24)
    return F.concat(F.lit("p"), name, F.lit("@"), F.substring_index(text, "@", -1))


def _pseudonym(found: Column, key: str) -> Column:
    """Null where the value is not valid."""
    chosen = F.when(F.contains(found, F.lit("@")), _mail(found, key))
    for pattern, change in ((ADDRESS, _address), (DATE, _date), (SOCIAL, _social), (PHONE, _phone)):
        chosen = chosen.when(found.rlike(f"^(?:{pattern})$"), change(found, key))
    return chosen.otherwise(_card(found, key))


def pseudonymize(text: Column, key: str) -> Column:
    """Struct of ``text`` with every valid value replaced and ``n_replaced``.

    Valid are mail and IPv4 addresses, dates as 2024-12-31, 12/31/2024 or 31.12.2024, US social
    security numbers and phone numbers, and card numbers with a right check digit. All other text,
    also a number that fails its check, stays as it is. A null text stays null, with 0 replaced.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: F.struct(v.alias("old"), _pseudonym(v, key).alias("new")))

    def replaced(values: Column) -> Column:
        joined = F.zip_with(
            F.split(text, ANY, -1), values, lambda a, v: F.concat(a, F.coalesce(v["new"], v["old"], F.lit("")))
        )
        n_replaced = F.coalesce(F.size(F.filter(values, lambda v: v["new"].isNotNull())), F.lit(0))
        return F.struct(F.array_join(joined, "").alias("text"), n_replaced.alias("n_replaced"))

    # The values are bound to a name first, or each use would work them out again.
    return F.element_at(F.transform(F.array(found), replaced), 1)


def documents_pseudonymized(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All ``documents`` with pseudonyms for personal values. Give a secret ``key`` for real data."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonymize(F.col("text"), key).alias("found")).select(
        "doc_id", F.col("found.n_replaced").cast("long").alias("n_replaced"), "found.text"
    )
