import random

from souk.plans.places import city_name_mapping, city_typo_candidates


def test_spellings_of_one_city_meet(spark):
    rows = [("SP", c) for c in ["São D'Oeste", "Sao Doeste", "Sao Doeste", "São-D’OESTE", "Bø", "Bo", "--", "-", None]]
    rows += [(None, "Sao Doeste")]
    got = {(r.state, r.city): (r.records, r.main_city, r.city_records) for r in city_name_mapping(spark.createDataFrame(rows, "state string, city string")).collect()}
    assert len(got) == 8
    for city, n in (("São D'Oeste", 1), ("Sao Doeste", 2), ("São-D’OESTE", 1)):
        assert got["SP", city] == (n, "Sao Doeste", 4)
    assert all(got["SP", c] == (1, c, 1) for c in ("Bø", "Bo", "--", "-"))
    assert got[None, "Sao Doeste"] == (1, "Sao Doeste", 1)


def test_accents_of_any_script_meet(spark):
    # Each name as one character and with a combining mark.
    rows = [("SP", c) for c in ["\u304c", "\u304b\u3099", "\u0622", "\u0627\u0653", "Á", "A\u0301", "한"]]
    got = {r.city: r.city_records for r in city_name_mapping(spark.createDataFrame(rows, "state string, city string")).collect()}
    assert list(got.values()).count(2) == 6 and got["한"] == 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typos_equal_comparing_all_names(spark):
    rng = random.Random(1)
    names = {"".join(rng.choice("abç") for _ in range(rng.randint(1, 6))) for _ in range(150)} | {"x" * 400, "x" * 401, "--", "ab ba"}
    rows = [(state, name) for name in sorted(names) for state in ("SP", None) for _ in range(rng.randint(0, 3))]
    customers = spark.createDataFrame(rows, "state string, city string")
    cities = {(r.state, r.main_city, r.city_records) for r in city_name_mapping(customers).collect() if r.city != "--"}
    plain = lambda name: name.replace("ç", "c").replace(" ", "")
    want = set()
    for a in cities:
        for b in cities:
            if a[0] == b[0] and (-a[2], a[1]) < (-b[2], b[1]) and abs(len(a[1]) - len(b[1])) < 3 and distance(plain(a[1]), plain(b[1])) == 1:
                want.add((a[0], b[1], b[2], a[1], a[2]))
    got = city_typo_candidates(customers).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50
