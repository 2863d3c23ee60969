"""Carpooling reports as jobs over a folder of tables.

Each job takes a session and the folder that holds the model's tables and
returns a lazy DataFrame.  Where a report can be stated in plain SQL, the SQL
sits beside the job as a constant (DuckDB dialect, the tables registered as
views under their names); tests compare the job with it.

Month reports take ``as_of``; when it is omitted they report as of the day
after the newest publication, so a window always covers the latest month the
data holds rather than the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import analytics as A
from tripline.operators import matching as M
from tripline.operators import retention as R
from tripline.operators import versions as V
from tripline.sources.tables import read_table


def _trips(spark, root):
    return read_table(spark, root, "trips")


def _users(spark, root):
    return read_table(spark, root, "users")


def _bookings(spark, root):
    return read_table(spark, root, "bookings")


def _steps(spark, root):
    return read_table(spark, root, "steps")


def _as_of(trips: DataFrame, as_of):
    return A.day_after_latest_publication(trips) if as_of is None else as_of


# --- shared SQL pieces -------------------------------------------------------------

# The default report date, as SQL.
AS_OF_SQL = "(SELECT CAST(max(created_at_date) AT TIME ZONE 'UTC' AS DATE) + 1 FROM trips)"

TRIP_COLUMNS_SQL = (
    "pk_trip_id, fk_driver_id, departure_display_name, departure_country, departure_gps_coordinate, "
    "departure_date, departure_time, arrival_display_name, arrival_country, arrival_gps_coordinate, "
    "favourite_route, number_of_seats, booking_without_approval, price_per_seat, return_trip, "
    "insured_trip, additional_information, created_at_date, last_updated_at_date, deleted_at_date"
)

USER_COLUMNS_SQL = (
    "pk_user_id, first_name, last_name, email, birthdate, phone, gender, profile_picture, "
    "phone_confirmed, email_confirmed, identity_document_confirmed, minibio, "
    "discussion_preference_level, music_preference_level, smoking_preference_level, "
    "animal_preference_level, vaccinal_pass_preference_level, created_at_date, "
    "last_updated_at_date, deleted_at_date"
)


def _desc_all(columns_sql: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns_sql.split(","))


# Newest version per trip: latest update (else creation), then highest price, then the row.
LATEST_TRIPS_SQL = f"""latest_trips AS (
  SELECT {TRIP_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk_trip_id
      ORDER BY coalesce(last_updated_at_date, created_at_date) DESC NULLS LAST,
               price_per_seat DESC NULLS LAST, {_desc_all(TRIP_COLUMNS_SQL)}) AS rn
    FROM trips) WHERE rn = 1),
live_trips AS (SELECT * FROM latest_trips WHERE deleted_at_date IS NULL)"""

USERS_WITH_DEFAULTS_SQL = """users_d AS (
  SELECT pk_user_id, first_name, last_name, email, birthdate, phone, gender, profile_picture,
    coalesce(phone_confirmed, false) AS phone_confirmed,
    coalesce(email_confirmed, false) AS email_confirmed,
    coalesce(identity_document_confirmed, false) AS identity_document_confirmed,
    minibio,
    coalesce(discussion_preference_level, 2) AS discussion_preference_level,
    coalesce(music_preference_level, 2) AS music_preference_level,
    coalesce(smoking_preference_level, 2) AS smoking_preference_level,
    coalesce(animal_preference_level, 2) AS animal_preference_level,
    coalesce(vaccinal_pass_preference_level, 2) AS vaccinal_pass_preference_level,
    created_at_date,
    coalesce(last_updated_at_date, created_at_date) AS last_updated_at_date,
    deleted_at_date
  FROM users)"""

LATEST_USERS_SQL = f"""{USERS_WITH_DEFAULTS_SQL},
latest_users AS (
  SELECT {USER_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk_user_id
      ORDER BY last_updated_at_date DESC NULLS LAST, {_desc_all(USER_COLUMNS_SQL)}) AS rn
    FROM users_d) WHERE rn = 1),
live_users AS (SELECT * FROM latest_users WHERE deleted_at_date IS NULL)"""

# Unique bookings joined to their step's price (bookings with a missing step kept, price NULL).
PRICED_BOOKINGS_SQL = """ub AS (SELECT DISTINCT * FROM bookings),
us AS (SELECT DISTINCT * FROM steps),
priced AS (
  SELECT ub.*, us.price_per_seat AS step_price, us.fk_trip_id AS step_trip_id,
         us.pk_step_id IS NOT NULL AS has_step,
         us.price_per_seat * ub.number_of_seats AS price
  FROM ub LEFT JOIN us ON us.pk_step_id = ub.fk_step_id)"""


# --- versions and defaults ---------------------------------------------------------


def apply_trip_defaults(spark: SparkSession, root: str) -> DataFrame:
    return V.apply_trip_defaults(_trips(spark, root))


APPLY_TRIP_DEFAULTS_SQL = f"""
SELECT * REPLACE (coalesce(last_updated_at_date, created_at_date) AS last_updated_at_date)
FROM trips"""


def apply_user_defaults(spark: SparkSession, root: str) -> DataFrame:
    return V.apply_user_defaults(_users(spark, root))


APPLY_USER_DEFAULTS_SQL = f"WITH {USERS_WITH_DEFAULTS_SQL} SELECT * FROM users_d"


def latest_trip_version(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_trip_version(_trips(spark, root))


LATEST_TRIP_VERSION_SQL = f"WITH {LATEST_TRIPS_SQL} SELECT * FROM latest_trips"


def latest_user_version(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_user_version(_users(spark, root))


LATEST_USER_VERSION_SQL = f"WITH {LATEST_USERS_SQL} SELECT * FROM latest_users"


def live_trips(spark: SparkSession, root: str) -> DataFrame:
    return V.live(_trips(spark, root))


LIVE_TRIPS_SQL = "SELECT * FROM trips WHERE deleted_at_date IS NULL"


def live_users(spark: SparkSession, root: str) -> DataFrame:
    return V.live_users(_users(spark, root))


LIVE_USERS_SQL = f"WITH {LATEST_USERS_SQL} SELECT * FROM live_users"


# --- publication counts --------------------------------------------------------------


def trips_rolling_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    trips = _trips(spark, root)
    return A.trips_rolling_month(trips, _as_of(trips, as_of))


_UTC_CREATED = "(created_at_date AT TIME ZONE 'UTC')"

TRIPS_ROLLING_MONTH_SQL = f"""
WITH p AS (SELECT {AS_OF_SQL} AS as_of)
SELECT count(pk_trip_id) AS num_trips FROM trips, p
WHERE {_UTC_CREATED} BETWEEN CAST(p.as_of - INTERVAL 1 MONTH AS TIMESTAMP) AND CAST(p.as_of AS TIMESTAMP)
  AND deleted_at_date IS NULL"""


def trips_calendar_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    trips = _trips(spark, root)
    return A.trips_calendar_month(trips, _as_of(trips, as_of), closed=True)


def trips_calendar_month_open(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    trips = _trips(spark, root)
    return A.trips_calendar_month(trips, _as_of(trips, as_of), closed=False)


def trips_calendar_month_with_deleted(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    trips = _trips(spark, root)
    return A.trips_calendar_month(trips, _as_of(trips, as_of), closed=True, include_deleted=True)


_CAL = f"""p AS (SELECT CAST(date_trunc('month', {AS_OF_SQL} - INTERVAL 1 MONTH) AS TIMESTAMP) AS lo),
b AS (SELECT lo, lo + INTERVAL 1 MONTH AS hi FROM p)"""

TRIPS_CALENDAR_MONTH_SQL = f"""
WITH {_CAL}
SELECT count(pk_trip_id) AS num_trips FROM trips, b
WHERE {_UTC_CREATED} BETWEEN b.lo AND b.hi AND deleted_at_date IS NULL"""

TRIPS_CALENDAR_MONTH_OPEN_SQL = f"""
WITH {_CAL}
SELECT count(pk_trip_id) AS num_trips FROM trips, b
WHERE {_UTC_CREATED} >= b.lo AND {_UTC_CREATED} < b.hi AND deleted_at_date IS NULL"""

TRIPS_CALENDAR_MONTH_WITH_DELETED_SQL = f"""
WITH {_CAL}
SELECT count(pk_trip_id) AS num_trips FROM trips, b
WHERE {_UTC_CREATED} BETWEEN b.lo AND b.hi"""


def top_country_rolling_month(spark: SparkSession, root: str, as_of=None, k: int = 1) -> DataFrame:
    trips = _trips(spark, root)
    return A.top_country_rolling_month(trips, _as_of(trips, as_of), k)


def top_country_calendar_month(spark: SparkSession, root: str, as_of=None, k: int = 1) -> DataFrame:
    trips = _trips(spark, root)
    return A.top_country_calendar_month(trips, _as_of(trips, as_of), k)


TOP_COUNTRY_ROLLING_MONTH_SQL = f"""
WITH p AS (SELECT {AS_OF_SQL} AS as_of)
SELECT departure_country, count(*) AS num_publications FROM trips, p
WHERE {_UTC_CREATED} BETWEEN CAST(p.as_of - INTERVAL 1 MONTH AS TIMESTAMP) AND CAST(p.as_of AS TIMESTAMP)
  AND deleted_at_date IS NULL
GROUP BY departure_country
ORDER BY num_publications DESC, departure_country ASC NULLS LAST
LIMIT 1"""

TOP_COUNTRY_CALENDAR_MONTH_SQL = f"""
WITH {_CAL}
SELECT departure_country, count(*) AS num_publications FROM trips, b
WHERE {_UTC_CREATED} BETWEEN b.lo AND b.hi AND deleted_at_date IS NULL
GROUP BY departure_country
ORDER BY num_publications DESC, departure_country ASC NULLS LAST
LIMIT 1"""


def publications_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.publications_by_country(_trips(spark, root))


PUBLICATIONS_BY_COUNTRY_SQL = """
SELECT departure_country, count(*) AS num_publications FROM trips
WHERE deleted_at_date IS NULL GROUP BY departure_country"""


def monthly_trips_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trips_by_country(_trips(spark, root))


MONTHLY_TRIPS_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('month', {_UTC_CREATED}) AS DATE) AS month, departure_country, count(*) AS num_trips
FROM trips WHERE deleted_at_date IS NULL GROUP BY ALL"""


def monthly_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trip_counts(_trips(spark, root))


MONTHLY_TRIP_COUNTS_SQL = f"""
WITH {LATEST_TRIPS_SQL}
SELECT CAST(date_trunc('month', {_UTC_CREATED}) AS DATE) AS month,
  count(*) AS published, count(deleted_at_date) AS deleted, count(*) - count(deleted_at_date) AS live
FROM latest_trips GROUP BY ALL"""


def daily_departures_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_departures_by_country(_trips(spark, root))


DAILY_DEPARTURES_BY_COUNTRY_SQL = f"""
WITH {LATEST_TRIPS_SQL}
SELECT departure_date, departure_country, count(*) AS num_trips,
  CAST(sum(number_of_seats) AS BIGINT) AS seats_offered
FROM live_trips GROUP BY ALL"""


# --- users ---------------------------------------------------------------------------


def decode_user_preferences(spark: SparkSession, root: str) -> DataFrame:
    return A.decode_user_preferences(_users(spark, root))


DECODE_USER_PREFERENCES_SQL = f"""
WITH {LATEST_USERS_SQL}
SELECT pk_user_id,
  CASE discussion_preference_level WHEN 1 THEN 'chatterbox' WHEN 2 THEN 'talks when comfortable'
    WHEN 3 THEN 'discreet' END AS discussion,
  CASE music_preference_level WHEN 1 THEN 'music all the way' WHEN 2 THEN 'depends on the music'
    WHEN 3 THEN 'silence' END AS music,
  CASE smoking_preference_level WHEN 1 THEN 'smokers welcome' WHEN 2 THEN 'smoking breaks outside'
    WHEN 3 THEN 'no smoking' END AS smoking,
  CASE animal_preference_level WHEN 1 THEN 'loves animals' WHEN 2 THEN 'some animals'
    WHEN 3 THEN 'no animals' END AS animals,
  CASE vaccinal_pass_preference_level WHEN 1 THEN 'shows pass' WHEN 2 THEN 'does not show pass'
    END AS vaccination_pass
FROM latest_users"""


def preference_distribution(spark: SparkSession, root: str) -> DataFrame:
    return A.preference_distribution(_users(spark, root))


_PREFERENCE_CODES_SQL = """codes AS (
  SELECT pk_user_id, 'discussion_preference_level' AS column_name, discussion_preference_level AS code FROM latest_users
  UNION ALL SELECT pk_user_id, 'music_preference_level', music_preference_level FROM latest_users
  UNION ALL SELECT pk_user_id, 'smoking_preference_level', smoking_preference_level FROM latest_users
  UNION ALL SELECT pk_user_id, 'animal_preference_level', animal_preference_level FROM latest_users
  UNION ALL SELECT pk_user_id, 'vaccinal_pass_preference_level', vaccinal_pass_preference_level FROM latest_users)"""

PREFERENCE_DISTRIBUTION_SQL = f"""
WITH {LATEST_USERS_SQL}, {_PREFERENCE_CODES_SQL}
SELECT column_name, code, count(*) AS users FROM codes GROUP BY ALL"""


def preference_code_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.preference_code_violations(_users(spark, root))


PREFERENCE_CODE_VIOLATIONS_SQL = f"""
WITH {LATEST_USERS_SQL}, {_PREFERENCE_CODES_SQL}
SELECT pk_user_id, column_name, code FROM codes
WHERE NOT (code BETWEEN 1 AND CASE WHEN column_name = 'vaccinal_pass_preference_level' THEN 2 ELSE 3 END)"""


def user_confirmation_funnel(spark: SparkSession, root: str) -> DataFrame:
    return A.user_confirmation_funnel(_users(spark, root))


USER_CONFIRMATION_FUNNEL_SQL = f"""
WITH {LATEST_USERS_SQL}
SELECT phone_confirmed, email_confirmed, identity_document_confirmed, count(*) AS users
FROM live_users GROUP BY ALL"""


def user_roles(spark: SparkSession, root: str) -> DataFrame:
    return A.user_roles(_users(spark, root), _trips(spark, root), _bookings(spark, root))


USER_ROLES_SQL = """
SELECT u.pk_user_id,
  EXISTS (SELECT 1 FROM trips t WHERE t.fk_driver_id = u.pk_user_id) AS is_driver,
  EXISTS (SELECT 1 FROM bookings b WHERE b.fk_passenger_id = u.pk_user_id) AS is_passenger
FROM (SELECT DISTINCT pk_user_id FROM users) u"""


def user_role_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.user_role_counts(user_roles(spark, root))


USER_ROLE_COUNTS_SQL = f"""
WITH roles AS ({USER_ROLES_SQL}),
named AS (
  SELECT CASE WHEN is_driver AND is_passenger THEN 'both' WHEN is_driver THEN 'driver_only'
    WHEN is_passenger THEN 'passenger_only' ELSE 'neither' END AS role FROM roles),
all_roles AS (SELECT * FROM (VALUES ('neither'), ('passenger_only'), ('driver_only'), ('both')) v(role))
SELECT a.role, count(n.role) AS users FROM all_roles a LEFT JOIN named n ON n.role = a.role GROUP BY a.role"""


def signup_to_first_trip(spark: SparkSession, root: str) -> DataFrame:
    return A.signup_to_first_trip(_users(spark, root), _trips(spark, root))


SIGNUP_TO_FIRST_TRIP_SQL = f"""
WITH {LATEST_USERS_SQL},
first_trip AS (SELECT fk_driver_id, min(created_at_date) AS first_at FROM trips GROUP BY fk_driver_id)
SELECT CAST(date_trunc('month', u.created_at_date AT TIME ZONE 'UTC') AS DATE) AS signup_month,
  count(*) AS users, count(f.first_at) AS drivers,
  count(*) FILTER (WHERE f.first_at >= u.created_at_date
                   AND f.first_at <= u.created_at_date + INTERVAL 720 HOUR) AS drivers_30d
FROM latest_users u LEFT JOIN first_trip f ON f.fk_driver_id = u.pk_user_id
GROUP BY ALL"""


def driver_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.driver_candidates(_users(spark, root), _trips(spark, root))


DRIVER_CANDIDATES_SQL = f"""
WITH {LATEST_USERS_SQL}, {LATEST_TRIPS_SQL}
SELECT u.pk_user_id, count(*) AS live_trips
FROM live_users u JOIN live_trips t ON t.fk_driver_id = u.pk_user_id
WHERE u.phone_confirmed AND u.email_confirmed AND u.identity_document_confirmed
GROUP BY u.pk_user_id"""


# --- bookings and revenue --------------------------------------------------------------


def trip_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_occupancy(_trips(spark, root), _bookings(spark, root))


TRIP_OCCUPANCY_SQL = f"""
WITH {LATEST_TRIPS_SQL},
ub AS (SELECT DISTINCT * FROM bookings),
per_step AS (SELECT fk_trip_id, fk_step_id, count(*) AS n, sum(number_of_seats) AS seats FROM ub GROUP BY ALL),
per_trip AS (SELECT fk_trip_id, sum(n) AS n, sum(seats) AS seats, max(seats) AS peak FROM per_step GROUP BY ALL)
SELECT t.pk_trip_id, t.number_of_seats,
  CAST(coalesce(p.n, 0) AS BIGINT) AS bookings,
  CAST(coalesce(p.seats, 0) AS BIGINT) AS seats_booked,
  CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_step_seats,
  CASE WHEN t.number_of_seats <> 0 THEN coalesce(p.peak, 0) / t.number_of_seats END AS fill_rate
FROM live_trips t LEFT JOIN per_trip p ON p.fk_trip_id = t.pk_trip_id"""


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_by_country_month(_trips(spark, root), _bookings(spark, root), _steps(spark, root))


REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_SQL}, {PRICED_BOOKINGS_SQL}
SELECT CAST(date_trunc('month', t.departure_date) AS DATE) AS month, t.departure_country,
  count(*) AS bookings, CAST(sum(p.number_of_seats) AS BIGINT) AS seats, CAST(sum(p.price) AS BIGINT) AS revenue
FROM priced p JOIN live_trips t ON t.pk_trip_id = p.fk_trip_id
WHERE p.has_step AND p.number_of_seats IS NOT NULL
GROUP BY ALL"""


def driver_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.driver_activity(_trips(spark, root), _bookings(spark, root), _steps(spark, root))


DRIVER_ACTIVITY_SQL = f"""
WITH {LATEST_TRIPS_SQL}, {PRICED_BOOKINGS_SQL},
per_trip AS (SELECT fk_trip_id, count(*) AS n, sum(number_of_seats) AS seats, sum(price) AS revenue
             FROM priced GROUP BY fk_trip_id)
SELECT t.fk_driver_id, count(*) AS trips_published, CAST(sum(t.number_of_seats) AS BIGINT) AS seats_offered,
  CAST(coalesce(sum(p.n), 0) AS BIGINT) AS bookings_received,
  CAST(coalesce(sum(p.seats), 0) AS BIGINT) AS seats_sold,
  CAST(coalesce(sum(p.revenue), 0) AS BIGINT) AS revenue
FROM live_trips t LEFT JOIN per_trip p ON p.fk_trip_id = t.pk_trip_id
GROUP BY t.fk_driver_id"""


def top_drivers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.top_drivers_by_revenue(driver_activity(spark, root), k)


TOP_DRIVERS_BY_REVENUE_SQL = f"""
WITH activity AS ({DRIVER_ACTIVITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, fk_driver_id ASC) AS INTEGER) AS rank,
  fk_driver_id, revenue, bookings_received
FROM activity ORDER BY revenue DESC, fk_driver_id ASC LIMIT 10"""


def passenger_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.passenger_activity(_bookings(spark, root), _steps(spark, root))


PASSENGER_ACTIVITY_SQL = f"""
WITH {PRICED_BOOKINGS_SQL}
SELECT fk_passenger_id, count(*) AS bookings, count(DISTINCT fk_trip_id) AS trips,
  CAST(coalesce(sum(number_of_seats), 0) AS BIGINT) AS seats,
  CAST(coalesce(sum(price), 0) AS BIGINT) AS spend
FROM priced GROUP BY fk_passenger_id"""


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_active_users(_trips(spark, root), _bookings(spark, root))


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {LATEST_TRIPS_SQL},
tm AS (SELECT pk_trip_id, fk_driver_id, CAST(date_trunc('month', departure_date) AS DATE) AS month FROM live_trips),
d AS (SELECT month, count(DISTINCT fk_driver_id) AS active_drivers FROM tm GROUP BY month),
r AS (SELECT tm.month, count(DISTINCT b.fk_passenger_id) AS active_passengers
      FROM bookings b JOIN tm ON tm.pk_trip_id = b.fk_trip_id GROUP BY tm.month)
SELECT d.month, d.active_drivers, CAST(coalesce(r.active_passengers, 0) AS BIGINT) AS active_passengers
FROM d LEFT JOIN r ON r.month = d.month"""


# --- returning drivers and resold seats --------------------------------------------------


def driver_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.driver_retention_cohorts(_trips(spark, root))


DRIVER_RETENTION_COHORTS_SQL = f"""
WITH {LATEST_TRIPS_SQL},
active AS (SELECT DISTINCT fk_driver_id, date_trunc('month', created_at_date)::date AS m FROM latest_trips),
firsts AS (SELECT fk_driver_id, min(m) AS cohort_month FROM active GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS drivers FROM firsts GROUP BY 1),
every AS (SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(m) FROM active)) + 1)) AS months_since FROM cohorts)
SELECT e.cohort_month, e.months_since, e.drivers, count(a.fk_driver_id) AS active_drivers,
  count(a.fk_driver_id) / e.drivers AS retention
FROM every e LEFT JOIN (active a JOIN firsts f ON f.fk_driver_id = a.fk_driver_id)
  ON f.cohort_month = e.cohort_month AND date_diff('month', f.cohort_month, a.m) = e.months_since
GROUP BY e.cohort_month, e.months_since, e.drivers"""


def booking_step_reuse(spark: SparkSession, root: str) -> DataFrame:
    tables = (read_table(spark, root, name) for name in ("trips", "steps", "step_positions", "bookings"))
    return R.booking_step_reuse(*tables)


BOOKING_STEP_REUSE_SQL = f"""
WITH {LATEST_TRIPS_SQL},
booked AS (SELECT fk_step_id, fk_trip_id, sum(number_of_seats) AS n FROM (SELECT DISTINCT * FROM bookings) GROUP BY ALL),
places AS (SELECT fk_step_id, min(position) AS position FROM step_positions GROUP BY 1),
along AS (
  SELECT s.fk_trip_id, s.pk_step_id, row_number() OVER w AS step_number, t.number_of_seats, coalesce(b.n, 0) AS seats_booked,
    coalesce(sum(coalesce(b.n, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seats_sold_before
  FROM (SELECT DISTINCT pk_step_id, fk_trip_id FROM steps) s JOIN latest_trips t ON t.pk_trip_id = s.fk_trip_id
  LEFT JOIN places p ON p.fk_step_id = s.pk_step_id
  LEFT JOIN booked b ON b.fk_step_id = s.pk_step_id AND b.fk_trip_id = s.fk_trip_id
  WINDOW w AS (PARTITION BY s.fk_trip_id ORDER BY p.position NULLS LAST, s.pk_step_id))
SELECT *, greatest(least(seats_booked, number_of_seats) - greatest(number_of_seats - seats_sold_before, 0), 0) AS seats_resold
FROM along"""


def passenger_journeys(spark: SparkSession, root: str) -> DataFrame:
    return R.passenger_journeys(_bookings(spark, root), _steps(spark, root), read_table(spark, root, "step_positions"))


# A ride starts where the step before is not the passenger's.
PASSENGER_JOURNEYS_SQL = """
WITH places AS (SELECT fk_step_id, min(position) AS position FROM step_positions GROUP BY 1),
s AS (SELECT u.*, row_number() OVER (PARTITION BY fk_trip_id ORDER BY position NULLS LAST, pk_step_id) AS n
  FROM (SELECT DISTINCT pk_step_id, fk_trip_id, price_per_seat FROM steps) u LEFT JOIN places ON fk_step_id = pk_step_id),
b AS (SELECT fk_passenger_id, s.fk_trip_id, pk_step_id, n, count(*) AS bookings, coalesce(sum(number_of_seats), 0) AS seats,
    coalesce(sum(price_per_seat * number_of_seats), 0) AS price
  FROM (SELECT DISTINCT * FROM bookings) k JOIN s ON s.pk_step_id = k.fk_step_id AND s.fk_trip_id = k.fk_trip_id GROUP BY ALL),
starts AS (SELECT *, coalesce(n - lag(n) OVER w > 1, true) AS starts FROM b WINDOW w AS (PARTITION BY fk_passenger_id, fk_trip_id ORDER BY n)),
rides AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY fk_passenger_id, fk_trip_id ORDER BY n) AS ride FROM starts)
SELECT fk_trip_id, fk_passenger_id, arg_min(pk_step_id, n) AS first_step_id, arg_max(pk_step_id, n) AS last_step_id,
  CAST(count(*) AS INT) AS steps, CAST(sum(bookings) AS BIGINT) AS bookings, CAST(max(seats) AS BIGINT) AS seats, CAST(sum(price) AS BIGINT) AS price
FROM rides GROUP BY fk_trip_id, fk_passenger_id, ride"""


# --- routes and places -------------------------------------------------------------------


def top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return A.top_routes(_trips(spark, root), k)


TOP_ROUTES_SQL = f"""
WITH {LATEST_TRIPS_SQL}
SELECT departure_display_name, arrival_display_name, count(*) AS num_trips
FROM live_trips GROUP BY ALL
ORDER BY num_trips DESC, departure_display_name ASC NULLS LAST, arrival_display_name ASC NULLS LAST
LIMIT 20"""


def cross_border_share(spark: SparkSession, root: str) -> DataFrame:
    return A.cross_border_share(_trips(spark, root))


CROSS_BORDER_SHARE_SQL = f"""
WITH {LATEST_TRIPS_SQL}
SELECT departure_country, count(*) AS trips,
  count(*) FILTER (WHERE lower(trim(arrival_country)) <> lower(trim(departure_country))) AS cross_border,
  CAST(count(*) FILTER (WHERE lower(trim(arrival_country)) <> lower(trim(departure_country))) AS DOUBLE)
    / count(*) AS share
FROM live_trips GROUP BY departure_country"""


def departure_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.departure_hour_profile(_trips(spark, root))


DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH {LATEST_TRIPS_SQL},
h AS (
  SELECT CASE WHEN regexp_full_match(departure_time, '([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?')
    AND CAST(regexp_extract(departure_time, '^([0-9]{{1,2}})', 1) AS INTEGER) BETWEEN 0 AND 23
    AND CAST(regexp_extract(departure_time, '^[0-9]{{1,2}}:([0-9]{{2}})', 1) AS INTEGER) BETWEEN 0 AND 59
    AND (NOT regexp_full_match(departure_time, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         OR CAST(regexp_extract(departure_time, ':([0-9]{{2}})$', 1) AS INTEGER) BETWEEN 0 AND 59)
    THEN CAST(regexp_extract(departure_time, '^([0-9]{{1,2}})', 1) AS INTEGER) END AS departure_hour
  FROM live_trips)
SELECT departure_hour, count(*) AS num_trips FROM h GROUP BY departure_hour"""


def parse_trip_coordinates(spark: SparkSession, root: str, lat_first: bool = True) -> DataFrame:
    return A.trip_points(_trips(spark, root), lat_first)


def parse_step_coordinates(spark: SparkSession, root: str, lat_first: bool = True) -> DataFrame:
    return A.step_points(_steps(spark, root), lat_first)


def trip_distance_km(spark: SparkSession, root: str, lat_first: bool = True) -> DataFrame:
    return A.trip_distance_km(_trips(spark, root), lat_first)


def price_per_km_by_country(spark: SparkSession, root: str) -> DataFrame:
    return A.price_per_km_by_country(_trips(spark, root))


# --- rows that belong together --------------------------------------------------------


def match_return_trips(spark: SparkSession, root: str) -> DataFrame:
    return M.match_return_trips(_trips(spark, root))


_CLOCK_SQL = r"""CASE WHEN regexp_matches(departure_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN
  CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60
  + coalesce(TRY_CAST(nullif(split_part(departure_time, ':', 3), '') AS INT), 0) END"""

MATCH_RETURN_TRIPS_SQL = f"""
WITH {LATEST_TRIPS_SQL},
t AS (SELECT *, {_CLOCK_SQL} AS clock FROM latest_trips WHERE deleted_at_date IS NULL),
pairs AS (SELECT a.pk_trip_id, b.pk_trip_id AS back, b.departure_date - a.departure_date AS days,
    row_number() OVER (PARTITION BY a.pk_trip_id ORDER BY b.departure_date, b.pk_trip_id) AS rn
  FROM t a JOIN t b ON a.fk_driver_id = b.fk_driver_id AND a.departure_display_name = b.arrival_display_name
    AND a.arrival_display_name = b.departure_display_name
    AND (b.departure_date > a.departure_date OR b.departure_date = a.departure_date AND b.clock > a.clock))
SELECT t.pk_trip_id, p.back AS return_trip_id, CAST(p.days AS INT) AS days_until_return
FROM t LEFT JOIN pairs p ON p.pk_trip_id = t.pk_trip_id AND p.rn = 1 WHERE t.return_trip"""


def rebook_deleted_trips(spark: SparkSession, root: str) -> DataFrame:
    return M.rebook_deleted_trips(_trips(spark, root), _bookings(spark, root))


REBOOK_DELETED_TRIPS_SQL = f"""
WITH {LATEST_TRIPS_SQL},
per_step AS (SELECT fk_trip_id, fk_step_id, count(*) AS n, sum(number_of_seats) AS seats FROM (SELECT DISTINCT * FROM bookings) GROUP BY ALL),
booked AS (SELECT fk_trip_id, CAST(sum(n) AS BIGINT) AS bookings, CAST(coalesce(max(seats), 0) AS BIGINT) AS peak FROM per_step GROUP BY 1),
t AS (SELECT * FROM latest_trips LEFT JOIN booked ON fk_trip_id = pk_trip_id),
pairs AS (SELECT a.pk_trip_id, b.pk_trip_id AS other, b.departure_date - a.departure_date AS days,
    row_number() OVER (PARTITION BY a.pk_trip_id ORDER BY b.departure_date, b.pk_trip_id) AS rn
  FROM t a JOIN t b ON a.departure_display_name = b.departure_display_name AND a.arrival_display_name = b.arrival_display_name
    AND b.departure_date >= a.departure_date AND b.number_of_seats - coalesce(b.peak, 0) >= a.peak
  WHERE a.deleted_at_date IS NOT NULL AND b.deleted_at_date IS NULL)
SELECT t.pk_trip_id, t.bookings, t.peak AS seats_needed, p.other AS new_trip_id, CAST(p.days AS INT) AS days_later
FROM t LEFT JOIN pairs p ON p.pk_trip_id = t.pk_trip_id AND p.rn = 1 WHERE t.deleted_at_date IS NOT NULL AND t.bookings IS NOT NULL"""


def link_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return M.link_duplicate_accounts(_users(spark, root))
