"""Small hand-made offer rows and scored rows used across tests.

All names, prices and scores are invented for the tests.
"""

import datetime as dt

from offerlens.schema import OFFER_SCHEMA

D = dt.date
T = dt.datetime


def offer(snapshot, checkin, orig, disc, code, rooms, name, stars, sid=1, loaded=None):
    snap = T(snapshot.year, snapshot.month, snapshot.day) if isinstance(snapshot, dt.date) and not isinstance(snapshot, dt.datetime) else snapshot
    return (sid, snap, checkin, 5, orig, disc, code, rooms, name, stars, loaded or snap + dt.timedelta(hours=5))


SMALL_OFFERS = [
    offer(D(2015, 7, 17), D(2015, 8, 12), 1200.0, 1000.0, 1, 6, "Alpha Inn", 4),
    offer(D(2015, 7, 17), D(2015, 8, 12), 1200.0, 900.0, 2, 6, "Alpha Inn", 4),
    offer(D(2015, 7, 18), D(2015, 8, 12), 1000.0, 950.0, 1, 5, "Alpha Inn", 4, sid=2),
    offer(D(2015, 7, 17), D(2015, 8, 12), 800.0, 700.0, 3, 2, "Bob's Lodge", 3),
    offer(D(2015, 7, 17), D(2015, 8, 12), 800.0, 700.0, 2, 2, "Bob's Lodge", 3),
    offer(D(2015, 8, 18), D(2015, 8, 16), 2000.0, 1500.0, 4, 1, "Café Nord", 5, sid=3),
    offer(D(2015, 7, 18), D(2015, 8, 16), 625.0, 500.0, 4, 9, "Dune, The", 2, sid=2),
    offer(D(2015, 7, 18), D(2015, 8, 16), 0.0, 0.0, 5, 9, "Dune, The", 2, sid=2),
]


def small_offers(spark):
    return spark.createDataFrame(SMALL_OFFERS, OFFER_SCHEMA)


SCORED = [
    (1, "m", 1, 1, [0.7, 0.2, 0.0, 0.1]),
    (2, "m", 1, 2, [0.3, 0.6, 0.0, 0.1]),
    (3, "m", 2, 2, [0.2, 0.7, 0.0, 0.1]),
    (4, "m", 2, 2, [0.3, 0.6, 0.0, 0.1]),
    (5, "m", 4, 1, [0.5, 0.2, 0.0, 0.3]),
    (6, "m", 1, 1, [0.5, 0.2, 0.0, 0.3]),
]
SCORED_SCHEMA = "row_id long, model_name string, label int, prediction int, probability array<double>"


def scored(spark, extra=()):
    return spark.createDataFrame(list(SCORED) + list(extra), SCORED_SCHEMA)
