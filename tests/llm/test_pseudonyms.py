import datetime
import re

from memberlens.llm import pseudonyms
from memberlens.llm.pseudonyms import permute, pseudonymize

KEY = b"a key made up for the test"


def run(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return [(r["text"], r["n_replaced"]) for r in pseudonymize(rows, KEY).orderBy("id").collect()]


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


# All personal data below is made up for the tests.
def test_every_kind_keeps_its_format_and_stays_valid(spark):
    texts = [
        "card 4111 1111 1111 1111.",
        "call +1 (555) 555-7713 now",
        "from 97.51.17.173 at",
        "write und.34@mail7.example.com today",
        "born 1984-02-29,",
        "ssn 123-45-6789",
        "pay DE89 3704 0044 0532 0130 00 AND MORE",
        'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"',
    ]
    found = run(spark, *texts)
    for old, (new, n) in zip(texts, found):
        assert n == 1 and new != old, old
        # The parts of a network address may change in length, and hex digits may become letters.
        shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d+" if "from" in s else r"\d", "9", s))
        assert shape(new) == shape(old) or "token" in old and len(new) == len(old)
    digits = re.sub(r"\D", "", found[0][0])
    assert pseudonyms._check_digit(digits[:-1]) == digits[-1]
    assert all(int(p) < 256 for p in re.search(r"[\d.]+\d", found[2][0])[0].split("."))
    datetime.date.fromisoformat(found[4][0][5:15])
    account = re.search(r"DE[\d ]+\d", found[6][0])[0].replace(" ", "")
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1 and found[6][0].endswith(" AND MORE")


def test_equal_values_stay_linked_in_any_spelling(spark):
    (a, _), (b, _), (c, _) = run(spark, "4111 1111 1111 1111", "x 4111111111111111, +1 555 555 7713", "(555) 555-7713")
    assert a.replace(" ", "") == b[2:18]
    assert re.sub(r"\D", "", b[20:])[1:] == re.sub(r"\D", "", c)


def test_values_beside_other_numbers(spark):
    card, phone, account = "4111 1111 1111 1111", "415-555-0123", "BE68 5390 0754 7034"
    (new_card, _), (new_phone, _), (new_account, _) = run(spark, card, phone, account)
    texts = {
        f"{card} 12/26": f"{new_card} 12/26",
        **{f"{card} {code}": f"{new_card} {code}" for code in range(100, 130)},
        f"{card.replace(' ', '')} 123": f"{new_card.replace(' ', '')} 123",
        f"12/26 {card}": f"12/26 {new_card}",
        f"{phone} 94110": f"{new_phone} 94110",
        f"{phone} 94114": f"{new_phone} 94114",
        f"{phone} {card} 1": f"{new_phone} {new_card} 1",
        f"{account} {card}": f"{new_account} {new_card}",
        "1995 1996 1997 1999 2000 2001 2002": "1995 1996 1997 1999 2000 2001 2002",
    }
    assert [t for t, _ in run(spark, *texts)] == list(texts.values())


def test_dates_in_any_spelling(spark):
    (day, _), (leap, _) = run(spark, "1984-03-14", "1984-02-29")
    year, month, rest = day.split("-")
    short = (year, int(month), int(rest))
    texts = {
        "3/14/1984": "{1}/{2}/{0}".format(*short),
        "14/3/1984": "{1}/{2}/{0}".format(*short),
        "14.3.1984": "{2}.{1}.{0}".format(*short),
        "1984-3-14": "{0}-{1}-{2}".format(*short),
        "1984-02-29T10:00": f"{leap}T10:00",
        "1984-02-29T10:00:00Z": f"{leap}T10:00:00Z",
        **{t: t for t in ("2/30/1984", "31.4.1984", "1984-02-29Test", "1.2.1984.5")},
    }
    assert [t for t, _ in run(spark, *texts)] == list(texts.values())


def test_what_is_not_personal_data_stays(spark):
    texts = [None, "", "no digits", "4111111111111112", "1.2.3.300 and 1.2.3.4.5", "2015-02-30", "version 4.0.", "000-12-3456", "12345678901234567890123", "x" * 200_000, "1 2 3 4 5 @ 6"]
    assert run(spark, *texts) == [(t, 0) for t in texts]


def test_other_columns_stay_in_place(spark):
    df = spark.createDataFrame([("1.2.3.4", 5, "a")], "text string, n_replaced int, b string")
    assert pseudonymize(df, KEY).columns == ["text", "b", "n_replaced"]
    assert pseudonymize(df.limit(0), KEY).count() == 0
