"""Map each job to the DuckDB reference query that defines its expected result."""

from boxreel.plans.quality import keys, profiles
from boxreel.plans.reviews import raters
from boxreel.plans.studies import scores
from boxreel.plans.warehouse import load, maintenance
from boxreel.streaming import loads, statistics

# Generated IDs and values that depend on arrival order are covered by other tests.
UNCHECKED_COLUMNS = {
    load.load_movie: ("movie_id",),
    load.load_user_reviews: ("review_id",),
    load.load_expert_reviews: ("expert_review_id",),
    maintenance.repair_expert_reviews: ("id",),
    loads.stream_upsert_movie: ("movie_id", "title", "reldate"),
    loads.stream_load_user_reviews: ("idvscore",),
}
