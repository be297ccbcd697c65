"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.people`."""

from loadbay.queries.sql_fragments import FULL_NAME

FLAT_NAMES = "SELECT name.firstname, name.middlename, name.lastname, salary FROM people"

NAME_LINES = f"SELECT id, {FULL_NAME} || ', ' || salary AS line FROM people"

OLDEST_AGE = "SELECT max(age) AS oldest_age FROM people"
