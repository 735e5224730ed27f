"""Small test feeds that cover each type of data quality issue at least once.

All names, IDs and texts are synthetic, and the malformed lines are intentional.
"""

from starcast.olap.queries import FEATURED_BUSINESS

MALFORMED_LINES = [
    None,
    "",
    "  ",
    "null",
    "404",
    "[]",
    '[{"business_id": "b1"}]',
    '{"business_id": "b1"',
    '{"business_id": "b1"} trailing',
    '{"business_id": "b1"}{"business_id": "b2"}',
    "{'business_id': 'b1'}",
]

TEMPERATURE = [
    (20200601, 12.5, 25.5, 11.0, 21.4),
    (20200602, -2.5, -0.5, 11.0, 21.5),
    (20200603, 9.0, 18.2, 11.0, 21.6),
    (20200603, 9.1, 18.4, 11.0, 21.6),
    (20200604, 9.0, 30.0, 11.0, 21.7),
    (20200604, 9.0, 26.0, 11.0, 21.7),
    (20200605, 20.0, 10.0, None, None),
    (20200607, float("nan"), None, float("inf"), 1e30),
    (20200608, 0.0001, 4.0, 11.0, 22.0),
    (20191231, 1.0, 2.0, 0.0, 5.0),
    (20210103, -7.0, -1.0, 0.0, 5.0),
    (20210104, -3.0, 3.0, 0.0, 5.0),
    (20200230, 1.0, 2.0, 3.0, 4.0),
    (2020061, 1.0, 2.0, 3.0, 4.0),
    (None, None, None, None, None),
]

PRECIPITATION = [
    ("20200601", "0.49", "1.5"),
    ("20200602", "0.5", "1.5"),
    ("20200603", " 9.5 ", "M"),
    ("20200604", "3", "1.5"),
    ("20200604", "0", "1.5"),
    ("20200604", "0", "1.5"),
    ("20200605", "T", ""),
    ("20200606", "7", "1.5"),
    ("20200607", "12", None),
    ("20191231", "-2.5", '1,"2"'),
    ("20210103", "1,2", "1.5"),
    ("20210104", "2", "1.5"),
    ("20200230", "1", "1"),
    ("unknown", "1", "1"),
    (None, None, None),
]

_CAFE = {
    "business_id": FEATURED_BUSINESS,
    "name": "Café Zelt",
    "address": "1 Made-up Road",
    "city": "Bapler",
    "state": "QV",
    "postal_code": "00123",
    "latitude": 42.5,
    "longitude": "-39.25",
    "stars": 4.5,
    "review_count": "2.5",
    "is_open": 1,
    "categories": "Cafés, Food,, Food,\tGifts, ",
    "attributes": {
        "Ambience": "{'romantic': True, u'casual': None, 'divey': False}",
        "GoodForMeal": '{"lunch": true, "dinner": null}',
        "BusinessParking": "{'lot': True, 'valet': Fal",
        "Music": "{'dj': False}",
        "OutdoorSeating": "False",
        "HasTV": "None",
        "Caters": True,
        "WiFi": "u'free'",
        "RestaurantsPriceRange2": "2.5",
    },
    "hours": {
        "Monday": "8:0-22:30",
        "sunday": "18:0-2:0",
        "Tuesday": "Closed",
        "Friday": None,
    },
}

BUSINESS = [
    _CAFE,
    _CAFE,
    {
        **_CAFE,
        "name": None,
        "city": "BAPLER ",
        "attributes": {
            "Ambience": "{'divey': True}",
            "OutdoorSeating": "TRUE",
            "WiFi": "'no'",
        },
        "hours": {"Monday": "8:0-12:0", "Wednesday": "0:0-0:0", "Holiday": "1:0-2:0"},
    },
    {
        "business_id": "b2",
        "name": "Two",
        "is_open": 2,
        "attributes": "None",
        "hours": "never",
    },
    {
        "business_id": "B2",
        "name": "",
        "is_open": "1",
        "attributes": {},
        "postal_code": 4711,
    },
    {
        "business_id": "b3",
        "address": "",
        "city": " ",
        "state": "",
        "latitude": 123.4,
        "stars": 0.5,
        "review_count": "n/a",
        "categories": "food",
        "attributes": {
            "Ambience": "{}",
            "GoodForMeal": "{'tea': None}",
            "OutdoorSeating": "false",
        },
        "hours": {"Monday": "25:0-9:5", "Tuesday": "9:0"},
    },
    {
        "name": "No id",
        "categories": "Hidden",
        "attributes": {"BusinessParking": "{'lot': False}"},
    },
    {},
    *MALFORMED_LINES,
]


def _make_review(
    review_id, date, stars=4, business_id=FEATURED_BUSINESS, **overrides
) -> dict:
    return {
        "review_id": review_id,
        "business_id": business_id,
        "user_id": "u1",
        "stars": stars,
        "useful": 1,
        "funny": 0,
        "cool": 2,
        "text": f"Text of {review_id}.",
        "date": date,
        **overrides,
    }


REVIEW = [
    _make_review("plain", "2020-06-01 10:00:00"),
    _make_review("resent", "2020-06-01T11:00:00", 5),
    _make_review("resent", "2020-06-01T11:00:00", 5),
    _make_review("resent", " 2020-06-01 11:00:00 ", "5.0"),
    _make_review("edited", "2020-06-02", 1, text="RAIN, again"),
    _make_review("edited", "2020-06-03T08:00:00.250Z", 2.5, text="The train rains."),
    _make_review(
        "edited", "2020-06-06 09:00:00", 3, text="Written on a day without weather."
    ),
    _make_review("edited", "2020-06-01 09:00:00", 3, business_id="nowhere", text=None),
    _make_review("tied", "2021-01-03 09:00:00", 3, text="é", user_id="u2"),
    _make_review(
        "tied", "2021-01-03 09:00:00", 3, text="\U0001f327 rainy\u2028\n", user_id="u2"
    ),
    _make_review(
        "multiplied", "2020-06-04 23:59:59", 2, business_id="b2", user_id="u2", text=""
    ),
    _make_review(
        "no star", "2020-06-05 00:00:00", "n/a", useful=None, funny=-1, user_id=None
    ),
    _make_review("ten stars", "2020-06-07 12:00:00", 10, business_id="b3", user_id=""),
    _make_review(
        "too large", "2019-12-31 12:00:00", 1, business_id="b3", useful=10**20
    ),
    _make_review("next year", "2021-01-04 12:00:00", 1, business_id="b2", text=12),
    _make_review(None, "2020-06-01 12:00:00"),
    _make_review("no business", "2020-06-01 12:00:00", business_id=None),
    _make_review("wrong case", "2020-06-01 12:00:00", business_id="B3"),
    _make_review("dry feed only", "2020-06-08 12:00:00"),
    _make_review("impossible day", "2020-02-30 12:00:00"),
    _make_review("plain", None, 1),
    {"origin": {"date": "2020-06-01", "review_id": "nested"}, "Stars": [5]},
    *MALFORMED_LINES,
]

USER = [
    {
        "user_id": "u1",
        "average_stars": 3.64,
        "elite": "2019, 2020,20,",
        "friends": "u2, u3,u1,u2,",
    },
    {"user_id": "u1", "average_stars": "2.5", "elite": "2020", "friends": "ghost, U4"},
    {
        "user_id": "u2",
        "name": "",
        "member_since": "2011-01-02",
        "elite": "",
        "friends": "u1",
    },
    {
        "user_id": "u3",
        "fans": -1,
        "member_since": "unknown",
        "elite": "None",
        "friends": "None",
    },
    {"user_id": "u4", "fans": "n/a", "friends": ""},
    {"user_id": "u5", "friends": " u6 "},
    {"user_id": "u6", "friends": None},
    {"elite": "2020", "friends": "u4, u5"},
    *MALFORMED_LINES,
]

CHECKIN = [
    {
        "business_id": FEATURED_BUSINESS,
        "date": "2020-06-01 01:59:59, 2020-06-01 02:00:00,2020-06-01 08:00:00, 2020-06-01 22:30:00",
    },
    {
        "business_id": FEATURED_BUSINESS,
        "date": "2020-06-03 23:59:59, 2020-06-04 00:00:00, , soon,",
    },
    {
        "business_id": "b3",
        "date": "2020-06-06 10:00:00, 2020-06-06 10:00:00, 2021-01-04 10:00:00",
    },
    {"business_id": "nowhere", "date": "2020-06-01 08:00:00"},
    {"business_id": None, "date": "2020-06-01 08:00:00"},
    {"business_id": "b2", "date": ""},
    {"business_id": "b2"},
    *MALFORMED_LINES,
]

TIP = [
    {
        "business_id": "b2",
        "user_id": "u1",
        "text": "",
        "date": "2020-07-01",
        "compliment_count": 1,
    },
    {"business_id": "nowhere", "user_id": " u1", "date": "", "compliment_count": "0.5"},
    {"text": "No ids.", "date": "2020-06-01 10:00:00"},
    *MALFORMED_LINES,
]

COVID = [
    {"business_id": "b2", "delivery or takeout": "FALSE", "Covid Banner": "False"},
    {"business_id": "b2", "delivery or takeout": True, "highlights": '[{"tag": "x"}]'},
    {
        "business_id": "b3",
        "delivery or takeout": "false",
        "Temporary Closed Until": "FALSE",
    },
    {
        "business_id": FEATURED_BUSINESS,
        "delivery or takeout": "unknown",
        "Covid Banner": "FALSE",
    },
    {
        "Call to action enabled": "TRUE",
        "Temporary Closed Until": "2020-09-01T00:00:00.000Z",
    },
    *MALFORMED_LINES,
]

BUSINESS_VERSION = [
    ('{"business_id": "b3", "name": "Old", "city": "", "valid_from": "2019-01-01"}', 3),
    ('{"business_id": "b3", "name": "New", "valid_from": "2020-06-07 23:00:00"}', 1),
    ('{"business_id": "b3", "name": "Old", "valid_from": "2020-06-07 01:00:00"}', None),
    ('{"business_id": "b3", "name": "Old", "valid_from": "2019-05-01"}', 2),
    ('{"business_id": "b2", "postal_code": 1010, "valid_from": "2021-01-01"}', 1),
    ('{"business_id": "b2", "valid_from": "soon"}', 1),
    ('{"valid_from": "2020-01-01"}', 1),
    ('{"business_id": "b2"', 3),
    (None, None),
]

FEEDS = {
    "business_version": BUSINESS_VERSION,
    "temperature": TEMPERATURE,
    "precipitation": PRECIPITATION,
    "business": BUSINESS,
    "review": REVIEW,
    "user": USER,
    "checkin": CHECKIN,
    "tip": TIP,
    "covid": COVID,
}
