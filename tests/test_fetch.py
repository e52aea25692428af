import datetime as dt

from barsmith.plans.daily import keep_payloads
from barsmith.schemas import ANSWERS
from barsmith.sources.fetch import payloads_of_answers


def fake_fetch(ticker, day):
    """Made-up vendor answers: two bars for listed names, nothing for 'GONE'."""
    if ticker == "GONE":
        return {"ticker": ticker, "status": "NOT_FOUND"}
    return {
        "ticker": ticker,
        "status": "OK",
        "results": [
            {"t": 1731661200000, "o": 1.0, "h": 2.0, "l": 0.5, "c": 1.5, "v": 10.0},
            {"t": 1731661260000, "o": 1.5, "h": 2.5, "l": 1.0, "c": 2.0, "v": 12.5},
        ],
    }


def test_raw_answers_are_parsed_and_stored(spark, workdir):
    """Made-up answers: bars, a refusal that carries bars, a refusal, an error page and one without results."""
    day, bar = dt.date(2024, 11, 15), '{"t":1731661200000,"o":1,"h":2.5,"l":0.5,"c":1.5,"v":1.2e+05}'
    bodies = [
        ("A", 200, f'{{"status":"OK","request_id":"r1","adjusted":false,"results":[{bar},{bar}]}}'),
        ("B", 429, f'{{"status":"ERROR","request_id":"r2","results":[{bar}]}}'),
        ("C", 403, '{"status":"NOT_AUTHORIZED"}'),
        ("D", 502, "<html>Bad Gateway</html>"),
        ("E", 200, '{"status":"OK","request_id":"r5"}'),
        ("F", 502, None),
    ]
    answers = spark.createDataFrame([(t, day, code, body) for t, code, body in bodies], ANSWERS)
    rows = {r.ticker: r for r in keep_payloads(payloads_of_answers(answers), f"{workdir}/payloads").collect()}
    assert {t: (r.request_id, r.status, r.adjusted) for t, r in rows.items()} == {
        "A": ("r1", "OK", False),
        "B": ("r2", "ERROR", True),
        "C": ("C/2024-11-15", "NOT_AUTHORIZED", True),
        "D": ("D/2024-11-15", "HTTP 502", True),
        "E": ("r5", "OK", True),
        "F": ("F/2024-11-15", "HTTP 502", True),
    }
    assert [b.v for b in rows["A"].results] == [120000.0] * 2 and all(rows[t].results is None for t in "BCDEF")
