"""Mapping from each entry point to the reference SQL for its expected result."""

from starcast.plans import queries as loads
from starcast.plans import sql as loads_sql

NONDETERMINISTIC_ID_LOADS = {
    loads.load_address: loads_sql.ADDRESSES_SQL,
    loads.load_category: loads_sql.CATEGORIES_SQL,
    loads.load_ambience_attribute: loads_sql.AMBIENCE_FLAGS_SQL,
    loads.load_good_for_meal_attribute: loads_sql.MEAL_FLAGS_SQL,
    loads.load_business_parking_attribute: loads_sql.PARKING_FLAGS_SQL,
    loads.load_other_attribute: loads_sql.SCALAR_ATTRIBUTES_SQL,
    loads.load_open_and_close_time: loads_sql.OPENING_HOURS_SQL,
    loads.load_covid: loads_sql.PANDEMIC_OFFERS_SQL,
    loads.load_user_elite: loads_sql.ELITE_YEARS_SQL,
    loads.load_user_friend: loads_sql.LISTED_FRIENDS_SQL,
    loads.load_tip: loads_sql.TIPS_SQL,
}
