from boxreel.plans.studies.credits import credit_track_records
from boxreel.sources.store import Store
from tests.support import collect_sorted_rows, write_tables


def test_track_records_include_only_earlier_release_dates(spark, tmp_path, as_if_large):
    """The names are made up for the test."""
    release_dates = {1: "2001-01-01", 2: "2001-01-01", 3: "2002-01-01", 4: "2003-01-01"}
    listings = [
        {"url": f"u{movie_id}", "castt": "Zoë Lee"} for movie_id in (1, 2, 3, 3)
    ]
    listings += [
        {
            "url": "u4",
            "castt": '|"Zoë\r\nLee" , ,N/A,zoë lee',
            "director": "Zoë Lee",
            "studio": "A,  Inc.",
        }
    ]
    folder = write_tables(
        tmp_path,
        movie=[
            (movie_id, f"u{movie_id}", "T", release_date)
            for movie_id, release_date in release_dates.items()
        ],
        performance=[(1, 1, 10, 1), (2, 1, 0, 1), (3, 1, 15.01, 1)],
        metaclean_raw=[*listings, {"url": "u1 ", "genre": "Drama"}, {}],
    )
    assert collect_sorted_rows(credit_track_records(spark, folder, output=folder)) == [
        (1, "actor", "Zoë Lee", 0, 0, None),
        (2, "actor", "Zoë Lee", 0, 0, None),
        (3, "actor", "Zoë Lee", 2, 1, 10),
        (4, "actor", "Zoë Lee", 3, 2, 12.505),
        (4, "actor", "zoë lee", 0, 0, None),
        (4, "director", "Zoë Lee", 0, 0, None),
        (4, "studio", "A, Inc.", 0, 0, None),
    ]
    assert collect_sorted_rows(
        Store(spark, folder).read("listings_without_film"), "url"
    ) == [(None,), ("u1 ",)]
