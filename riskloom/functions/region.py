"""Map free-text US locations to five regions."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import WS_CLASS, clean_label, strip

# US state and district codes of each region.
REGION_STATES = {
    "northeast": "ct ma me nh nj ny pa ri vt",
    "southeast": "al ar dc de fl ga ky la md ms nc sc tn va wv",
    "midwest": "ia il in ks mi mn mo nd ne oh sd wi",
    "southwest": "az nm ok tx",
    "west": "ak ca co hi id mt nv or ut wa wy",
}
STATE_TO_REGION = {code: region for region, codes in REGION_STATES.items() for code in codes.split()}


def _state_map() -> Column:
    pairs = itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(STATE_TO_REGION.items()))
    return F.create_map(*pairs)


def region_from_location(location) -> Column:
    """Region of a 'City, ST' style location.

    Null, blank or 'unknown' gives 'unknown'. Otherwise the lower-cased,
    stripped text is x; its token is the text after the last comma, or the
    last word when there is no comma. A known state token maps to its region;
    any other token returns x itself.
    """
    loc = F.col(location) if isinstance(location, str) else location
    x = F.lower(strip(loc))
    token = F.when(
        F.instr(x, ",") > 0, strip(F.substring_index(x, ",", -1))
    ).otherwise(F.regexp_extract(x, "([^" + WS_CLASS[1:-1] + "]+)$", 1))
    mapped = F.try_element_at(_state_map(), token)
    return F.when(x.isNull() | (x == "") | (x == "unknown"), F.lit("unknown")).otherwise(
        F.coalesce(mapped, x)
    )


def backfilled_region(state_code, location) -> Column:
    """State code as given (stripped, 'unknown' when empty), else the region of the location."""
    region = clean_label(state_code)
    if location is None:
        return region
    return F.when(region == "unknown", region_from_location(location)).otherwise(region)
