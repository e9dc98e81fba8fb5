"""Tests for parsing weather station reports and joining them to flights."""

from datetime import date

from holdshort.curation.columns import standardise
from holdshort.sources.tables import create_small_dataframe
from holdshort.weather import queries, reports
from holdshort.weather.joins import with_local_weather, with_weather
from holdshort.weather.stations import match_stations
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows

STATION = "00000100001"


def station_map(spark, *airports):
    rows = [(airport, STATION) for airport in airports]
    return create_small_dataframe(spark, rows, "airport_code string, station_id string")


def test_only_recognized_metar_codes_set_weather_flags(spark):
    cases = {
        "-RA BR": {"wx_rain", "wx_fog"},
        "P0002RA": {"wx_rain"},
        "+TSRA": {"wx_thunderstorm"},
        "FZRA": {"wx_freezing"},
        f"{'AO2 ' * 5000}SN HZ": {"wx_snow", "wx_haze_smoke"},
        "SHRA BLSN VCTS RAB05 -ra FG_": set(),
        None: set(),
    }
    flagged_df = reports.with_phenomena(
        table(spark, "observations", [{"rem": rem} for rem in cases])
    )
    actual = {
        row.rem: {flag for flag in reports.PHENOMENA if row[flag]}
        for row in flagged_df.collect()
    }
    assert actual == cases


def test_hourly_weather_aggregates_means_extremes_and_flags(spark):
    observations = table(
        spark,
        "observations",
        [
            {"tmp": "+0100,1", "aa1": None},
            {"tmp": "+0200,1", "vis": "000800,1", "aa1": "01,0025", "rem": "-SN"},
            {"tmp": "+9999,9", "vis": "999999,9"},
            {"tmp": "+1500,1"},
            {"tmp": "+0900,1", "report_type": "FM-16"},
            {"observed_at": "yesterday"},
        ],
    )
    hourly = reports.hourly_weather(
        observations, station_map(spark, "AAA", "BBB")
    ).select(
        "airport_code",
        "obs_date",
        "obs_hour",
        "reports",
        "temp_c",
        "visibility_m",
        "wx_snow",
    )
    assert_rows_equal(
        hourly, [(code, date(2015, 3, 9), 8, 3, 15, 800, 1) for code in ("AAA", "BBB")]
    )
    reasons = reports.get_rejected_reports(observations).select("reason")
    assert_rows_equal(reasons, [("implausible",), ("untimed",)])


def test_match_stations_prefers_icao_code_over_distance_among_active_stations(spark):
    stations = [
        {"usaf": "retired", "end_date": "20150630"},
        {"usaf": "older", "end_date": "20160101"},
        {"usaf": "newer", "icao": " KAAA ", "lat": "10"},
        {"usaf": "nowhere", "icao": "KCCC", "lat": "n/a"},
    ]
    airports = [{}, {"iata_code": "BBB"}, {"iata_code": "CCC", "latitude": None}]
    matches = match_stations(
        table(spark, "airports", airports), table(spark, "stations", stations)
    )
    assert_rows_equal(
        matches.drop("station_name"),
        [("AAA", "newer00001", "icao", None), ("BBB", "older00001", "nearest", 0)],
    )


def test_local_weather_join_accounts_for_time_zone(spark):
    readings = [
        {"tmp": "+0080,1"},
        {"tmp": "+0120,1", "observed_at": "2015-03-09T12:52:00"},
    ]
    airport_codes = ("AAA", "BBB", "CCC")
    observations = table(spark, "observations", readings)
    hourly = reports.hourly_weather(observations, station_map(spark, *airport_codes))
    flights = standardise(
        table(spark, "flights", [{"origin_airport": code} for code in airport_codes])
    )
    zones = table(
        spark, "airport_zones", [{}, {"iata_code": "BBB", "time_zone": "Mars/Olympus"}]
    )

    tz_naive_df = with_weather(flights, hourly).select("origin", "temp_c")
    assert_rows_equal(tz_naive_df, [(code, 8) for code in airport_codes])
    tz_aware_df = with_local_weather(flights, hourly, zones).select("origin", "temp_c")
    assert_rows_equal(tz_aware_df, [("AAA", 12), ("BBB", None), ("CCC", None)])


def test_station_csv_files_can_replace_observations_table(spark, tmp_path):
    (tmp_path / "station_files").mkdir()
    (tmp_path / "station_files" / "a.csv").write_text(
        f'TMP,REPORT_TYPE,DATE,STATION\n"-0055,1",FM-15,2015-03-09T08:52:00,{STATION}\n'
    )
    parsed_df = queries.observations_parse(spark, str(tmp_path))
    assert_rows_equal(
        parsed_df.select("station", "temp_c", "wind_speed"), [(STATION, -5.5, None)]
    )


def test_text_sample_is_deterministic_subset_of_routine_reports(spark, medium_dir):
    sample_df = queries.weather_text_samples(spark, medium_dir).drop("metar_text")
    assert sample_df.count() == 500
    assert set(collect_rows(sample_df)) <= set(
        collect_rows(queries.weather_phenomena(spark, medium_dir))
    )
    observations = reports.read_observations(spark, medium_dir)
    repartitioned_sample_df = reports.sample_metar_texts(observations.repartition(7))
    assert_rows_equal(
        repartitioned_sample_df, collect_rows(reports.sample_metar_texts(observations))
    )
