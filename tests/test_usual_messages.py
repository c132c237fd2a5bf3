"""Messages that one pattern accepts, and ones close to them. All are made up for the test."""

from __future__ import annotations

import rules_oracle as rules
from pyspark.sql import functions as F

from tocoline.functions import jsontext as J
from tocoline.operators import messages as M

F1 = '{"code":"fhr1","hr":140.50}'
U = '{"value" : [20, 21.0,-3.25 ,0.001], "code":"utrine", "unit":"a\\u00e9\\n"}'
S = '"kafka_start_time":1772410107394'

USUAL = [
    f'{{{S},"component":[{F1},{U}]}}',
    f' {{ "component" : [ {U} , {F1} ] , "dev" : {{"sn":"x","n":-0.5}}, {S} }}',
    f'{{"component":[],"kafka_receive_time":5,{S},"component":[{F1}]}}',
    f'{{{S},"component":[{{"code":"fhr2","hr":[{",".join(["140.25"] * 20_000)}]}},{U}]}}',
]
OTHER = [
    f'{{{S},"component":[{F1},{U},]}}',
    f'{{{S},"component":[{F1},{U}],}}',
    f'{{{S},"component":[{F1} {U}]}}',
    f'{{{S},"component":[{F1}]',
    f'{{{S}}}',
    f'{{"component":[{F1}]}}',
    f'{{"dev":{{{S}}},"component":[{F1}]}}',
    f'{{{S},"component":[{F1}],"component":null}}',
    f'{{{S},"component":[{{"code":"fhr1","value":1}}]}}',
    f'{{{S},"component":[{{"code":"utrine","hr":1}}]}}',
    f'{{{S},"component":[{{"value":1}}]}}',
    f'{{{S},"component":[{{"code":"fhr1","hr":1,"hr":null}},{U}]}}',
    f'{{{S},"component":[{{"code":"fhr1","hr":-0}},{{"code":"utrine","value":0.0001}}]}}',
    f'{{{S},"component":[{{"code":"fhr1","hr":01}}]}}',
    f'{{{S},"component":[{{"code":"fhr1","hr":12345678.5}},{{"code":"utrine","value":-5e-324}}]}}',
    f'{{{S}.0,"component":[{F1}]}}',
    f'{{{S},"\\u0063omponent":[],"component":[{F1}]}}',
]


def test_usual_messages_are_told_and_read_as_all_others(spark):
    texts = dict(enumerate([*USUAL, *OTHER]))
    df = spark.createDataFrame([*texts.items()], "offset int, value_text string")
    told = {r.offset for r in df.where(J.is_usual(F.col("value_text"))).collect()}
    assert told == set(range(len(USUAL)))

    errors = {r.offset: r.error for r in M.validate_messages(df).collect()}
    assert errors == {i: rules.validate(t) for i, t in texts.items()}
    found = {r.offset: (r.start_time, [tuple(c) for c in r.component or []]) for r in M.parse_messages(df).collect()}
    accepted = {i: rules.parse(t) for i, t in texts.items() if errors[i] is None}
    assert found == {i: (start, parts or []) for i, (start, parts) in accepted.items()}
