"""A small data set on the edges of the rules. All of it, damaged texts included, is made up for the tests."""

import random
from datetime import date, timedelta
from math import inf, nan

from tests.support import make_workbook

BIG_ID = 2**40


def _make_warehouse() -> dict[str, list]:
    rng = random.Random(7)
    films = [
        (i * 3, f"u/{i}", f"Film {i}", date(2001 + 7 * (i % 4), 1 + i % 12, 10))
        for i in range(1, 41)
    ]
    films += [
        (BIG_ID, "u/big", 'Zoë\'s "Ω" 電影 🎬', date(2004, 12, 31)),
        (-5, "u/lonely", "Lonely", date(2003, 3, 3)),
        (500, "u/twin-a", "Twin", date(2005, 1, 1)),
        (501, "u/twin-b", "Twin", date(2005, 1, 1)),
        (502, "u/bare", "Bare", date(2020, 2, 1)),
    ]
    reviewed_films = [(film[0], film[3]) for film in films[:41]] + [
        (999, date(2010, 1, 1))
    ]

    def sample_metric(base_value: float) -> float | None:
        return rng.choices([base_value, None, 0, -base_value], [30, 1, 1, 0.5])[0]

    def make_reviews(
        offsets: list[int], authors: list[str], max_score: int
    ) -> list[tuple]:
        return [
            (
                movie_id,
                author,
                release_date + timedelta(offset),
                rng.choices([rng.randint(0, max_score), None], [9, 1])[0],
            )
            for movie_id, release_date in reviewed_films
            for author in rng.sample(authors, 3)
            for offset in rng.sample(offsets, rng.randint(0, 2))
        ]

    user_reviews = make_reviews(
        [0, 3, 4, 15, 16, 28, 29], ["ann", "Ann", "", "NULL", "bo"], 10
    )
    critic_reviews = make_reviews(
        [-8, -7, 0, 3, 4], ["kim", "lee", "\uffee", "😀"], 100
    )
    return {
        "movie": films,
        "performance": [
            (
                movie_id,
                sample_metric(rng.randint(1, 6) * 10**6),
                sample_metric(rng.randint(10**5, 10**9)),
                sample_metric(rng.randint(10**3, 10**7)),
            )
            for movie_id, _ in reviewed_films[1:]
        ],
        "distribution": [
            (
                movie_id,
                sample_metric(rng.randint(10**3, 10**7)),
                sample_metric(rng.randint(1, 4000)),
                sample_metric(rng.randint(10, 90) / 10),
            )
            for movie_id, _ in reviewed_films[:1] + reviewed_films[2:]
        ],
        "user_reviews": [
            (BIG_ID + 2 * i, *row)
            for i, row in enumerate([*user_reviews, (3, "old", "2020-02-01", 9)])
        ],
        "expert_reviews": [
            (5 * i, row[0], None, *row[1:])
            for i, row in enumerate([*critic_reviews, (3, "old", "2020-02-01", 9)])
        ],
    }


def _make_listings() -> list[dict]:
    rows = [
        ("u/1", "Film 1", "10/02/2008"),
        ("u/2", "Film 2, corrected", "2015-03-10"),
        *[
            ("u/new", "New", day)
            for day in ("01/02/2020", "01/02/2020", " 1-2-2020 ", "Feb 1 2020")
        ],
        ("u/NEW", "new", "01/02/2020"),
        ("u/split", "Split", "01/02/2020"),
        ("u/split", "Split again", "01/02/2020"),
        ("u/chained", "Split again", "01/02/2020"),
        ("u/usurper", "Film 3", "10/04/2022"),
        ("u/heir", "Film 2", "10/03/2015"),
        ("u/twin-a", "Twin", "01/01/2005"),
        (" ", " ", "0001-01-01"),
        ("", "No url", "01/02/2020"),
        (None, "No url", "01/02/2020"),
        ("u/untitled", None, "01/02/2020"),
        ("u/untitled-too", None, "01/02/2020"),
        *[
            (f"u/undated-{i}", "Undated", day)
            for i, day in enumerate([None, "", "NULL", "31/02/2020", "01/02/2020\n"])
        ],
        ("u/dots", ' "|| Wait... what. \u00a0', "2020-02-01T10:00:00"),
    ]
    texts = [
        "a\r\nb",
        "lone\rreturn",
        '""',
        "| |x",
        "\\",
        'say \\"hi\\"',
        "null",
        "#note",
        ",",
        "\u2003\x1f",
        "x " * 20_000,
    ]
    return [
        *({"url": url, "title": title, "reldate": day} for url, title, day in rows),
        *(
            {"url": text, "title": "...", "summary": text, "reldate": text}
            for text in texts
        ),
        *(
            {"metascore": score, "userscore": score}
            for score in ("tbd", "1e1", "1e999", ".5", "7.", "7,5", "NaN", "7d")
        ),
        {},
    ]


def _make_sales() -> list[dict]:
    rows = [
        ("New", "01/02/2020", "$1,000.005", "2,433.5", None),
        ("New", "01/02/2020", "$1,000.005", "2,433.5", None),
        ("New", "01/02/2020", None, "1", "5"),
        ("New", "1/2/2020", "1", "7", "9"),
        ("Bare", "2020-02-01", "1.2.3", "2147483647.5", "-"),
        ("Bare", "01/02/2020", "999999999999.995", "N/A", "(500)"),
        ("Twin", "01/01/2005", "1e+06", "-.5", "$1.5M"),
        ("Film 1", "10/02/2008", "5", "5", "5"),
        ("Film 2", "10/03/2015", "6", "6", "6"),
        ("Film 2, corrected", "10/03/2015", "7", "8", "9"),
        ("FÏLM  4!", "24/05/2001", "0", "0", "0"),
        ("Film 4", "25/05/2001", "2", "3", "1"),
        ("Twins", "18/12/2004", "3", "1", "4"),
        ("Twn", "01/01/2005", "3", "1", "4"),
        ("...", "01/01/2005", "3", "1", "4"),
        *[
            (title, day, "1", "1", "1")
            for title in (None, "", "😀", "\uffee")
            for day in (None, "", "NULL", "01/02/2020")
        ],
    ]
    columns = (
        "title",
        "date_normalized",
        "production_budget",
        "theatre_count",
        "opening_weekend",
    )
    genres = ["Drama", "Drama", " Drama ", "drama", None, " nUll ", ""]
    return [
        {
            **dict(zip(columns, row)),
            "genre": genres[i % len(genres)],
            "avg_run_per_theatre": row[3],
        }
        for i, row in enumerate(rows)
    ]


def _make_staged_reviews() -> list[tuple]:
    """Return raw reviews as (url, score, author, date) tuples."""
    return [
        ("u/1", "1", "old", "01/02/2020"),
        *[
            ("u/1", score, "new", day)
            for score, day in [
                ("7", "20/02/2008"),
                (" +3 ", "2008-02-20"),
                ("x", "20/2/2008"),
            ]
        ],
        *[("u/1", "8", "copies", "21/02/2008")] * 30,
        *[
            ("u/4", score, f"odd {score}", "20/05/2001")
            for score in ("7.0", "-1", "2147483648", "", None, "NULL", "٣")
        ],
        *[("u/4", "5", author, "20/05/2001") for author in ("", "NULL", None, "ann ")],
        *[
            ("u/4", "5", "undated", day)
            for day in (None, "", "\\N", "30/02/2001", "01/01/0000")
        ],
        *[
            (url, "5", "lost", "02/02/2020")
            for url in (None, "", "U/1", "u/new", "u/split", "u/undated-0")
        ],
    ]


def _make_wide_reviews() -> list[tuple]:
    rng = random.Random(11)
    scores = [
        70.125,
        -0.125,
        999.99,
        1000.0,
        1e30,
        nan,
        inf,
        None,
        *(rng.randint(0, 10) * 10.0 for _ in range(60)),
    ]
    dates = [
        "Mar 5 2019",
        "Mar 05 2021",
        "mar 5 2019",
        "Mar 5, 2019",
        "Feb 30 2019",
        "Foo 5 2019",
        None,
    ]

    def sample_feature(base_value: float) -> float | None:
        return rng.choices([base_value, None, nan, inf], [25, 1, 1, 1])[0]

    rows = [
        (
            *(
                f"u/{i % 5}",
                score,
                None,
                dates[i % len(dates)],
                rng.choice(["Fine.", "", None]),
            ),
            *(
                sample_feature(rng.randint(1, 50)),
                sample_feature(rng.random()),
                sample_feature(rng.random()),
                sample_feature(i % 3),
                0.1,
            ),
        )
        for i, score in enumerate(scores)
    ]
    return rows + rows[-2:]


def _make_files() -> dict[str, list]:
    sales = [
        [
            "Year",
            "Release / Date",
            "Title",
            None,
            "Théâtre Count",
            "Notes",
            "NOTES",
            "Editor's Note (draft?)",
        ],
        [
            2020,
            date(2020, 2, 1),
            '| "Bare..."',
            None,
            2433,
            "a,\r\nb",
            None,
            None,
            "stray",
        ],
        [],
        [2003, "March 3rd", "Lonely", None, 12, None, "x"],
        [None, None, " ... "],
    ]
    critic_reviews = [
        ["URL", "idvscore", "reviewer", "dateP"],
        ["u/bare", 70, " By Zoë  O'Neil", "Feb 2 2020"],
    ]
    return {
        "workbooks": [
            ("_odd [name] 100%+.xlsx", "sales", make_workbook(sales)),
            ("../critics.xlsx", "expertreviews", make_workbook(critic_reviews)),
            ("headers only.xlsx", "sales", make_workbook([["Title"]])),
            ("blank.xlsx", "sales", make_workbook([])),
            ("cut off.xlsx", "sales", make_workbook(sales)[:400]),
            ("notes", "other feed", make_workbook([["Note"], ["kept"]])),
        ],
        "csv_exports": [
            (
                "a.csv",
                "userreviews",
                'u/1,,"",NULL\r\n\n"a,\r\n\'"b\'\'",it\'s,"it\'s",\\\nshort,row\n1,2,3,"open\n1,2,3,4',
            ),
            (
                "é *.csv",
                "expertreviews",
                '"head\ner"\nu/1,"""Kim""",, 7 ,kim,"\\"\n1,2,3,4,5,6,7\n',
            ),
            ("empty.csv", "sales", ""),
            ("header.csv", "metaclean", "url,title"),
            ("other.csv", "salesmen", "a,b,c,d"),
        ],
    }


def make_edge_case_tables() -> dict[str, list]:
    reviews = _make_staged_reviews()
    bylines = ["B", None, "A"]
    return {
        **_make_warehouse(),
        **_make_files(),
        "metaclean_raw": _make_listings(),
        "sales_raw": _make_sales(),
        "userreviews_raw": reviews,
        "expertreviews_raw": [
            (url, bylines[i % 3], None, score, author, day)
            for i, (url, score, author, day) in enumerate(reviews)
        ],
        "expert_reviews_full": _make_wide_reviews(),
    }
