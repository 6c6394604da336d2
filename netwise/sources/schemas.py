"""Declared schemas of the campaign tables.

Reading with a declared schema keeps text columns as text (household sizes
arrive typed by hand and must be parsed by rule, not by inference) and lets
a job fail fast when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

HOUSEHOLD_REGISTRATIONS = _s(
    ("event_uid", S), ("row_seq", L), ("org_unit_name", S), ("created_by", S),
    ("head_name", S), ("head_id", S), ("household_id", S), ("village", S),
    ("members", S), ("reported_nets", S), ("registration_type", S),
    ("created_at", TS), ("stored_at", TS), ("export_file", S), ("exported_at", TS),
)

PARENT_REF = _s(("id", S), ("name", S))

ORG_UNITS = _s(
    ("uid", S), ("row_seq", L), ("name", S), ("code", S), ("level", I),
    ("parent", PARENT_REF), ("opening_date", TS), ("last_updated", TS),
)

STAFF_ROSTER = _s(
    ("row_seq", L), ("district", S), ("full_name", S), ("org_unit_name", S),
    ("user_role", S), ("user_group", S), ("email", S), ("phone_number", S),
)

ROSTER_LEVELS = _s(
    ("row_seq", L), ("first_name", S), ("surname", S),
    ("level_1", S), ("level_2", S), ("level_3", S), ("level_4", S), ("level_5", S),
    ("email", S), ("phone_number", S), ("user_role_id", S), ("user_group_name", S),
)

USER_ACCOUNTS = _s(
    ("user_uid", S), ("username", S), ("first_name", S), ("surname", S),
    ("org_unit_uid", S), ("disabled", B), ("created_at", TS),
)

USER_GROUPS = _s(("group_uid", S), ("row_seq", L), ("name", S), ("code", S), ("created_at", TS))

API_RESPONSES = _s(
    ("response_id", L), ("request_key", S), ("attempt", I), ("status", I),
    ("body", S), ("received_at", TS),
)

CONCEPT_ROWS = _s(
    ("row_seq", L), ("concept_id", S), ("name", S), ("description", S), ("synonyms", S),
    ("answers", S), ("set_members", S), ("concept_class", S), ("datatype", S),
    ("changed_by", S), ("creator", S), ("field_count", I),
)

DATA_ELEMENT = _s(
    ("name", S), ("shortName", S), ("code", S), ("id", S), ("description", S),
    ("formName", S), ("domainType", S), ("valueType", S), ("aggregationType", S),
    ("zeroIsSignificant", B), ("categoryCombo", _s(("id", S))), ("url", S),
    ("optionSet", S), ("commentOptionSet", S), ("fieldMask", S), ("displayFormName", S),
)

DATA_ELEMENT_DOCS = _s(
    ("doc_uid", S), ("source_instance", S), ("exported_at", TS),
    ("data_elements", ArrayType(DATA_ELEMENT, True)),
)

EXISTING_LOCATIONS = _s(
    ("location_uuid", S), ("name", S), ("description", S), ("parent_uuid", S),
    ("retired", B), ("date_created", TS),
)

TABLES: dict[str, StructType] = {
    "household_registrations": HOUSEHOLD_REGISTRATIONS,
    "org_units": ORG_UNITS,
    "staff_roster": STAFF_ROSTER,
    "roster_levels": ROSTER_LEVELS,
    "user_accounts": USER_ACCOUNTS,
    "user_groups": USER_GROUPS,
    "api_responses": API_RESPONSES,
    "concept_rows": CONCEPT_ROWS,
    "data_element_docs": DATA_ELEMENT_DOCS,
    "existing_locations": EXISTING_LOCATIONS,
}
