"""Each carpool report equals its SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tripline.plans import carpool as C

CASES = [
    (C.apply_trip_defaults, C.APPLY_TRIP_DEFAULTS_SQL),
    (C.apply_user_defaults, C.APPLY_USER_DEFAULTS_SQL),
    (C.latest_trip_version, C.LATEST_TRIP_VERSION_SQL),
    (C.latest_user_version, C.LATEST_USER_VERSION_SQL),
    (C.live_trips, C.LIVE_TRIPS_SQL),
    (C.live_users, C.LIVE_USERS_SQL),
    (C.trips_rolling_month, C.TRIPS_ROLLING_MONTH_SQL),
    (C.trips_calendar_month, C.TRIPS_CALENDAR_MONTH_SQL),
    (C.trips_calendar_month_open, C.TRIPS_CALENDAR_MONTH_OPEN_SQL),
    (C.trips_calendar_month_with_deleted, C.TRIPS_CALENDAR_MONTH_WITH_DELETED_SQL),
    (C.top_country_rolling_month, C.TOP_COUNTRY_ROLLING_MONTH_SQL),
    (C.top_country_calendar_month, C.TOP_COUNTRY_CALENDAR_MONTH_SQL),
    (C.publications_by_country, C.PUBLICATIONS_BY_COUNTRY_SQL),
    (C.monthly_trips_by_country, C.MONTHLY_TRIPS_BY_COUNTRY_SQL),
    (C.monthly_trip_counts, C.MONTHLY_TRIP_COUNTS_SQL),
    (C.daily_departures_by_country, C.DAILY_DEPARTURES_BY_COUNTRY_SQL),
    (C.decode_user_preferences, C.DECODE_USER_PREFERENCES_SQL),
    (C.preference_distribution, C.PREFERENCE_DISTRIBUTION_SQL),
    (C.preference_code_violations, C.PREFERENCE_CODE_VIOLATIONS_SQL),
    (C.user_confirmation_funnel, C.USER_CONFIRMATION_FUNNEL_SQL),
    (C.user_roles, C.USER_ROLES_SQL),
    (C.user_role_counts, C.USER_ROLE_COUNTS_SQL),
    (C.signup_to_first_trip, C.SIGNUP_TO_FIRST_TRIP_SQL),
    (C.driver_candidates, C.DRIVER_CANDIDATES_SQL),
    (C.trip_occupancy, C.TRIP_OCCUPANCY_SQL),
    (C.revenue_by_country_month, C.REVENUE_BY_COUNTRY_MONTH_SQL),
    (C.driver_activity, C.DRIVER_ACTIVITY_SQL),
    (C.top_drivers_by_revenue, C.TOP_DRIVERS_BY_REVENUE_SQL),
    (C.passenger_activity, C.PASSENGER_ACTIVITY_SQL),
    (C.monthly_active_users, C.MONTHLY_ACTIVE_USERS_SQL),
    (C.driver_retention_cohorts, C.DRIVER_RETENTION_COHORTS_SQL),
    (C.booking_step_reuse, C.BOOKING_STEP_REUSE_SQL),
    (C.top_routes, C.TOP_ROUTES_SQL),
    (C.cross_border_share, C.CROSS_BORDER_SHARE_SQL),
    (C.departure_hour_profile, C.DEPARTURE_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, root), root, sql)
