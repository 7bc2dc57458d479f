import pytest
from gridtide.plans.dashboard import refresh_dashboard
from gridtide.sinks.database import Database
from tests.builders import at, cell_map, hourly_table, square
from tests.comparison import connect


@pytest.fixture
def hourly(spark):
    return hourly_table(spark, {1: {0: 4.0, 30: 8.0}, 9: {30: 12.0, 146.5: 16.0}})


@pytest.fixture
def cells(spark):
    return cell_map(spark, {1: square(0, 0), 2: None})


def test_database_loads_jdbc_settings_and_omits_password_from_repr(spark, settings):
    # The URL and password are dummy test values.
    settings(
        {
            "spark.gridtide.jdbc.url": "jdbc:example://host",
            "spark.gridtide.jdbc.password": "made-up",
        }
    )
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example://host",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
