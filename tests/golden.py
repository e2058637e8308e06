"""A small hand-built game day with the awkward cases the feature query must handle.

The rows are made up for the tests: one game of two periods with a
collapsed faceoff pair, a corrected shot version, a rebound, a shooter
missing from bios, same-second events, a backwards clock, a shot behind the
net at an empty net, a null and an empty strength, an unknown shot type and
a faceoff and a possession sharing a shot's sequence.
"""

import datetime as dt

from pyspark.sql import Row

from rinkwise.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
GAME = dict(season_uid=20232024, season_type=2, game_uid=1, date=dt.date(2024, 3, 1),
            period_type="REG", home=True, time_remaining="19:00", team_uid=5)


def _row(table, **values):
    base = {f: None for f in SCHEMAS[table].names}
    base.update(GAME)
    base.update(created_source="feed", created_timestamp=T0, modified_source="feed",
                modified_timestamp=T0)
    base.update(values)
    return Row(**base)


def shot(seq, clock, cls, x, y, strength="1551", athlete=10, shot_type="wrist", period=1,
         zone="OZ", modified=T0, probability=None):
    return _row("shots", sequence=seq, period_number=period, time_elapsed=clock, zone=zone,
                strength=strength, athlete_uid=athlete, danger="HD", **{"class": cls},
                shot=shot_type, x=x, y=y, goal_probability=probability,
                modified_timestamp=modified)


def build(spark, folder):
    """Write the golden tables below ``folder`` and return it."""
    shots = [
        shot(2, "00:05", "shot-on-goal", 70.0, 10.0),
        shot(2, "00:05", "shot-on-goal", 80.0, 10.0, modified=T1, probability=0.1),
        shot(3, "00:06", "goal", 85.0, -5.0, strength="1541", shot_type="snap", probability=0.4),
        shot(4, "00:06", "blocked-shot", 70.0, 0.0, shot_type=None, athlete=11),
        shot(5, "00:06", "missed-shot", 60.0, 0.0, athlete=99),
        shot(6, "00:06", "missed-shot", 95.0, 3.0, strength="1560", athlete=11,
             shot_type="other", probability=0.05),
        shot(7, "00:07", "shot-on-goal", 89.0, 0.0, strength=None),
        shot(8, "00:04", "shot-on-goal", 50.0, -20.0, strength="", probability=0.2),
        shot(9, "00:03", "goal", 88.0, 0.0, strength="0651", period=2, shot_type="backhand"),
        shot(10, "00:09", "shot-on-goal", 75.0, 0.0, strength="1451", period=2, zone="NZ",
             shot_type="tip-in", probability=0.3),
        shot(11, "00:12", "missed-shot", 75.0, 0.0, strength="1331", period=2,
             shot_type="slap", athlete=12),
    ]
    faceoffs = [
        _row("faceoffs", sequence=1, period_number=1, time_elapsed="00:00", zone="NZ",
             x=0.0, y=0.0, athlete_uid=a, winner=a == 10) for a in (10, 20)
    ] + [
        _row("faceoffs", sequence=9, period_number=2, time_elapsed="00:00", zone="NZ",
             x=0.0, y=0.0, athlete_uid=10, winner=True),
    ]
    hits = [
        _row("hits", sequence=12, period_number=2, time_elapsed="00:20", zone="DZ",
             x=-60.0, y=30.0, athlete_uid=a, hitman=a == 10) for a in (10, 20)
    ] + [
        _row("hits", sequence=13, period_number=2, time_elapsed="00:21", zone="DZ",
             x=-61.0, y=30.0, athlete_uid=10, hitman=True),
        _row("hits", sequence=13, period_number=2, time_elapsed="00:21", zone="NZ",
             x=-62.0, y=31.0, athlete_uid=20, hitman=False),
    ]
    possessions = [
        _row("possessions", sequence=10, period_number=2, time_elapsed="00:08", zone="DZ",
             x=-20.0, y=5.0, athlete_uid=20, **{"class": "takeaway"}),
    ]
    bios = [
        Row(**{**{f: None for f in SCHEMAS["bios"].names}, "athlete_uid": a, "handedness": h,
               "full_name": n, "created_source": "feed", "created_timestamp": T0,
               "modified_source": "feed", "modified_timestamp": T0})
        for a, h, n in ((10, "R", "Zoë Ångström"), (11, "L", "Łukasz Kowalczyk"), (12, None, "X"))
    ]
    for name, rows in (("shots", shots), ("faceoffs", faceoffs), ("hits", hits),
                       ("possessions", possessions), ("bios", bios)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
