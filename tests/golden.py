"""A small hand-made set of weekly files, gazetteer and aliases (invented for the tests).

Two weekly files hold eleven sale records between them and reach every
dedupe mode and geocode tier: a resend, a null-date duplicate, shared null
dealing numbers, a hectare area, an alias, a near-miss spelling on each side
of the fuzzy threshold, a place without coordinates, an out-of-state
postcode without its leading zero, short lines and a lower-case record type.
"""

from __future__ import annotations

WEEK1 = """A;HEADER;001;20240205
B;001;101;1;20240205;;;12;O'CONNELL ST;SYDNEY;2000;500;M;20240110;20240201;1000000;R2;R;RESIDENCE;;;;;AT1
C;001;101;1;ignored
B;001;102;1;20240205;;5;20;1ST AVE;BRIGHTON-LE-SANDS;2216;;;20240112;20240202;800000;R4;R;RESIDENCE;5;;;;AT2
B;001;103;1;20240205;;;7;OAK RD;GABLES;2765;1.5;H;20240115;20240203;3000000;RU4;V;VACANT LAND;;;;;AT3
B;002;104;1;20240205;;;1;KING ST;NEWCASTEL;2300;400;M;20240118;20240204;600000;R2;R;RESIDENCE;;;;;AT4
B;002;105;1;20240205;;;2;KING ST;NEWCASTL;2300;0;M;20240119;20240101;700000;R2;R;RESIDENCE;;;;;AT5;extra
Z;8"""

WEEK2 = """B;001;101;1;20240304;;;12;O'CONNELL ST;SYDNEY;2000;500;M;20240110;20240201;1000000;R2;R;RESIDENCE;;;;;AT1
B;001;106;1;20240304;;;9;OAK RD;GABLES;2765;2;H;;20240203;100;RU4;V;VACANT LAND;;;;;AT3
B;001;107;1;20240304;;;3;PIER ST;BARANGAROO;2000;100;M;20240205;20240301;2000000;B4;3;SHOP;;;;;
B;001;108;1;20240304;;;4;HAY ST;HAYMARKET;2000;90;M;20240206;20240302;900000;B4;3;SHOP;;;;;
B;003;109;1;20240304;;;8;BAY RD;DARWIN;800;300;M;20240230;20240302;POA;R2;R;RESIDENCE;;;;;AT6
B;003;110
b;003;111"""

GAZETTEER = [
    ("2000", "Sydney", "New South Wales", "NSW", -33.75, 151.0, "4"),
    ("2000", "SYDNEY", "New South Wales", "nsw", -34.25, 151.5, "4"),
    ("2000", "Haymarket", "New South Wales", "NSW", -33.25, 150.5, "4"),
    ("2000", "Barangaroo", "New South Wales", "NSW", None, None, None),
    ("2216", "Brighton-le-Sands", "New South Wales", "NSW", -34.0, 151.125, "4"),
    ("2765", "Box Hill", "New South Wales", "NSW", -33.5, 150.75, "4"),
    ("2300", "Newcastle", "New South Wales", "NSW", -33.0, 151.75, "4"),
    ("2300", "The Hill", "New South Wales", "NSW", -32.5, 151.25, "4"),
    ("0800", "Darwin", "Northern Territory", "NT", -12.5, 130.75, "4"),
]
GAZETTEER_SCHEMA = ("postcode string, place_name string, state_name string, state_code string, "
                    "latitude double, longitude double, accuracy string")

ALIASES = [("gables", "2765", "BOX  HILL"), ("Sydney", "2999", "Wrong Postcode")]
ALIAS_SCHEMA = "locality string, postcode string, canonical_locality string"


def line_rows():
    rows = []
    for name, text in (("week1.DAT", WEEK1), ("week2.DAT", WEEK2)):
        rows += [(name, i + 1, v) for i, v in enumerate(text.split("\n"))]
    return rows


def tables(spark):
    from saleyard.sources.lookups import alias_scan, gazetteer_scan
    lines = spark.createDataFrame(line_rows(), "source_file string, line_no int, value string")
    gaz = gazetteer_scan(spark.createDataFrame(GAZETTEER, GAZETTEER_SCHEMA))
    aliases = alias_scan(spark.createDataFrame(ALIASES, ALIAS_SCHEMA))
    return lines, gaz, aliases
