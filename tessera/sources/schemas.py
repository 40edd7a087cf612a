"""Declared schemas of the input tables, so reads never depend on inference."""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARCELS = _schema(
    ("id", L), ("parcelid", L), ("airconditioningtypeid", L), ("architecturalstyletypeid", L),
    ("buildingclasstypeid", L), ("buildingqualitytypeid", L), ("heatingorsystemtypeid", L),
    ("propertylandusetypeid", L), ("storytypeid", L), ("typeconstructiontypeid", L), ("fips", L),
    ("latitude", D), ("longitude", D), ("bathroomcnt", D), ("bedroomcnt", D),
    ("calculatedfinishedsquarefeet", D), ("fullbathcnt", D), ("roomcnt", D), ("unitcnt", D),
    ("yearbuilt", D), ("garagecarcnt", D), ("poolcnt", D), ("regionidzip", L),
    ("taxvaluedollarcnt", D), ("taxamount", D), ("lotsizesquarefeet", D), ("assessmentyear", D),
    ("propertyzoningdesc", S), ("propertycountylandusecode", S),
)

PARCEL_SALES = _schema(
    ("id", L), ("parcelid", L), ("logerror", D), ("transactiondate", T.DateType()),
    ("loaded_at", T.TimestampNTZType()),
)

SHOPPERS = _schema(("customer_id", L), ("gender", S), ("age", L), ("annual_income", L), ("spending_score", L))

POINTS = _schema(("point_id", L), ("x", D), ("y", D))

FLOWERS = _schema(
    ("flower_id", L), ("sepal_length", D), ("sepal_width", D), ("petal_length", D), ("petal_width", D),
    ("species", S),
)

# The seven code tables of the property records: (table, id column, description column, output name).
CODE_TABLES = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc", "ac_type"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc", "archtectural_style"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc", "bldg_class"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc", "heating"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc", "property_type"),
    ("storytype", "storytypeid", "storydesc", "story"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc", "construction_type"),
]

SCHEMAS: dict[str, T.StructType] = {
    "parcels": PARCELS,
    "parcel_sales": PARCEL_SALES,
    "shoppers": SHOPPERS,
    "points": POINTS,
    "flowers": FLOWERS,
    **{name: _schema((key, L), (desc, S)) for name, key, desc, _ in CODE_TABLES},
}

PROPERTY_TABLES = ["parcels", "parcel_sales"] + [t[0] for t in CODE_TABLES]
