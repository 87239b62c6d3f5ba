"""All personal values below are made up for the tests."""

import datetime
import hashlib
import random
import re

from pyspark.sql import functions as F

from patrolstat.llm import pseudonyms
from patrolstat.sources.tables import read_table

VALUES = {
    "4111111111111111": r"4\d{15}",
    "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
    "378282246310005": r"3\d{14}",
    "+1 (743) 555-3824": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "743-555-3824": r"\d{3}-\d{3}-\d{4}",
    "123-45-6789": r"\d{3}-\d{2}-\d{4}",
    "10.0.255.1": r"\d+\.\d+\.\d+\.\d+",
    "2024-02-29": r"\d{4}-\d{2}-\d{2}",
    "02/29/2024": r"\d{2}/\d{2}/\d{4}",
    "29.02.2024": r"\d{2}\.\d{2}\.\d{4}",
    "jo.doe@mail.example.com": r"p[0-9a-f]{24}@mail\.example\.com",
}
INVALID = ["4111111111111112", "2023-02-29", "13/40/2020", "666-12-1234", "300.1.1.1", "12345", "a@b", "1.2.3.4.5"]


def changed(spark, texts, key="k"):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = rows.select("i", pseudonyms.pseudonymize(F.col("text"), key).alias("r")).orderBy("i").collect()
    return [(r.r.text, r.r.n_replaced) for r in found]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_format_and_stay_linked(spark):
    texts = [f"{v} x" for v in VALUES] + [f"é\n({v})." for v in VALUES]
    found = changed(spark, texts)
    for (value, pattern), (first, n), (second, _) in zip(VALUES.items(), found, found[len(VALUES) :]):
        new = first.removesuffix(" x")
        assert n == 1 and new != value and re.fullmatch(pattern, new), (value, new)
        assert second == f"é\n({new})."
        if value[0] in "43" and len(value) > 14:
            assert luhn(new)
    for layout, i in (("%Y-%m-%d", 7), ("%m/%d/%Y", 8), ("%d.%m.%Y", 9)):
        datetime.datetime.strptime(found[i][0].removesuffix(" x"), layout)
    assert changed(spark, texts[:1], "other key")[0][0] != found[0][0]


def test_other_text_stays(spark):
    texts = [*INVALID, None, "", "4111111111111111 " * 3000]
    found = changed(spark, texts)
    assert found[:-1] == [(t, 0) for t in texts[:-1]]
    assert found[-1][1] == 3000 and len(found[-1][0]) == len(texts[-1])


def test_permutations_are_one_to_one(spark):
    days = spark.range(75 * 487).select(pseudonyms._feistel(F.col("id"), 75, 487, "k", "t").alias("v"))
    assert days.distinct().count() == 75 * 487
    assert days.agg(F.min("v"), F.max("v")).collect() == [(0, 75 * 487 - 1)]
    long = spark.range(500).select(F.format_string("%018d", 999999999999999999 - F.col("id")).alias("d"))
    numbers = long.select(pseudonyms._permuted_digits(F.col("d"), "k", "t").alias("d")).distinct().collect()
    assert len(numbers) == 500 and all(re.fullmatch(r"\d{18}", r.d) for r in numbers)


def test_nothing_personal_is_left_in_documents(spark, sf001):
    mail = re.compile(pseudonyms.MAIL)
    before = " ".join(r.text or "" for r in read_table(spark, sf001, "documents").collect())
    after = " ".join(r.text or "" for r in pseudonyms.documents_pseudonymized(spark, sf001).collect())
    old = set(mail.findall(before)) | set(re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", before))
    old |= {c for c in re.findall(r"(?<!\d)\d{16}(?!\d)", before) if luhn(c)}
    assert len(old) > 20 and not [v for v in old if v in after]


def undo(value, left, right, kind, key="k"):
    """Plain inverse of the keyed permutation: the rounds from the last to the first."""
    x, y = divmod(value, right)
    for number in range(pseudonyms.ROUNDS, 0, -1):
        digest = hashlib.sha256(f"{key}|{kind}|{number}|{left}|{x}".encode()).hexdigest()
        x, y, left, right = (y - int(digest[:15], 16)) % right, x, right, left
    return x * right + y


def test_the_key_leads_back_to_every_value(spark):
    rng = random.Random(5)
    phones = [f"{rng.randrange(10**10):010d}" for _ in range(60)]
    addresses = [rng.randrange(2**32) for _ in range(60)]
    days = [rng.randrange(36525) for _ in range(60)]
    inner = [f"{rng.randrange(10**14):014d}" for _ in range(60)]
    cards = [next(c for d in range(10) if luhn(c := f"4{i}{d}")) for i in inner]
    first = datetime.date.fromisoformat(pseudonyms.FIRST_DAY)
    texts = [
        f"{p[:3]}-{p[3:6]}-{p[6:]} {'.'.join(str(a >> s & 255) for s in (24, 16, 8, 0))} {first + datetime.timedelta(d)} {c}"
        for p, a, d, c in zip(phones, addresses, days, cards)
    ]
    for (text, n), phone, address, day, card in zip(changed(spark, texts), phones, addresses, days, cards):
        new_phone, new_address, new_day, new_card = text.split(" ")
        assert n == 4
        assert undo(int(new_phone.replace("-", "")), 10**5, 10**5, "phone") == int(phone)
        number = int.from_bytes(bytes(map(int, new_address.split("."))))
        assert undo(number, 2**16, 2**16, "address") == address
        moved = (datetime.date.fromisoformat(new_day) - first).days
        assert undo(moved, *pseudonyms.DATE_PARTS, "date") == day
        assert undo(int(new_card[1:-1]), 10**7, 10**7, "card") == int(card[1:-1]) and luhn(new_card)


def test_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([], "text string").select(pseudonyms.pseudonymize(F.col("text"), "k").alias("r"))
    assert rows.select("r.text", "r.n_replaced").collect() == []
