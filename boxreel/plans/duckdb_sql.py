"""DuckDB reference queries for independently validating the end-to-end pipelines."""

from boxreel.plans.studies.duckdb_sql import budget_tests_sql
from boxreel.plans.warehouse.duckdb_sql import child_loads_sql, film_load_sql

BUDGET_TESTS_OF_DELIVERY = f"WITH {film_load_sql(False)}, {child_loads_sql('loaded_movie', False)} {budget_tests_sql('loaded_')}"
