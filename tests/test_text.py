from voltline.functions.text import UNICODE_WORD
from voltline.operators import text


def test_token_examples(spark):
    df = spark.createDataFrame([("s", 1, "l'été The the x2")], "source string, line_no bigint, line string")
    ascii_tokens = [r["token"] for r in text.tokenize(df, ["source", "line_no"]).orderBy("position").collect()]
    uni_tokens = [r["token"] for r in text.tokenize(df, ["source", "line_no"], pattern=UNICODE_WORD).orderBy("position").collect()]
    assert ascii_tokens == ["l'", "t", "The", "the", "x"]
    assert uni_tokens == ["l'été", "The", "the", "x2"]


GAME_LINES = [
    "mira_7,TealOtters,10,1445230923951,2015-11-02 09:09:28.224",
    "mira_7,TealOtters,5,1445230924951",
    '"a,b",Red,-3,1445230925000,x',
    "bad,Red,1.5,1445230925000,x",
    "short,Red,4",
    "",
    "user,team,score,timestamp,readable_time",
    '"q""x",Blue, +7 ,1445230925000',
    ",,1,2",
]


def test_game_events_worked_example(spark):
    df = spark.createDataFrame([(x,) for x in GAME_LINES], "line string")
    parsed = text.parse_game_events(df)
    totals = {r["user"]: r["total_score"] for r in text.sum_score_by(parsed.where("parsed"), "user").collect()}
    assert totals == {"mira_7": 15, "a,b": -3, 'q"x': 7, "": 1}
    counts = text.count_parse_errors(parsed).first()
    assert (counts["lines"], counts["parsed"], counts["parse_errors"]) == (9, 5, 4)
    first = parsed.where("user = 'mira_7' AND score = 10").first()
    assert first["timestamp"] == 1445230923.951


def test_game_parse_matches_python_csv(spark, odd_dir):
    import csv
    import re

    from voltline.sources.tables import read_table

    lines = [r["line"] for r in read_table(spark, odd_dir, "game_lines").collect()]
    integer = re.compile(r"^\s*[+-]?[0-9]+\s*$")
    want = {}
    errors = 0
    for line in lines:
        row = next(csv.reader([line]), [])
        if len(row) >= 4 and integer.match(row[2]) and integer.match(row[3]) and abs(int(row[2])) < 2**63 and abs(int(row[3])) < 2**63:
            want[row[0]] = want.get(row[0], 0) + int(row[2])
        else:
            errors += 1
    parsed = text.parse_game_events(read_table(spark, odd_dir, "game_lines"))
    got = {r["user"]: r["total_score"] for r in text.sum_score_by(parsed.where("parsed"), "user").collect()}
    assert got == want
    assert text.count_parse_errors(parsed).first()["parse_errors"] == errors
