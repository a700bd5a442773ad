import duckdb
import pytest

from icecap.functions.names import normalize_name
from icecap.oracles import display_name_sql

# Worked spellings: raw feed name -> display name.
CASES = [
    ("PIERRE-LUC.DUBOIS", "Pierre-Luc Dubois"),
    ("J.T..MILLER", "J.T. Miller"),
    ("J.T.MILLER", "J.t Miller"),
    ("CONNOR.MCDAVID", "Connor Mcdavid"),
    ("RYAN.O'REILLY", "Ryan O'reilly"),
    ("TIM.STÜTZLE", "Tim Stützle"),
    ("A.J..JANSKO", "A.J. Jansko"),
    ("tim.stützle", "Tim Stützle"),
    ("ÅSA-LI.ÖST-BERG", "Åsa-Li Öst-Berg"),
    ("É.J..ÖBERG", "É.J. Öberg"),
    (None, None),
]


def test_spark_spelling(spark):
    df = spark.createDataFrame([(r,) for r, _ in CASES], "raw string")
    got = dict(df.select("raw", normalize_name("raw").alias("p")).collect())
    assert got == dict(CASES)


@pytest.mark.parametrize("raw,expected", CASES)
def test_sql_spelling(raw, expected):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x VARCHAR)")
    con.execute("INSERT INTO t VALUES (?)", [raw])
    value = con.sql(f"SELECT {display_name_sql('x')} FROM t").fetchall()[0][0]
    assert value == expected
