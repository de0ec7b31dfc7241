"""Arrow UDF that turns one page body into its anchors and a profile's nodes.

Only the ``html`` column travels to Python, in Arrow batches; the result is a
struct column, so every other column of the page row stays in the JVM and the
step needs no shuffle.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import html_tree
from larder.profiles import SiteProfile

NODE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
])
DOM = T.StructType([
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("nodes", T.ArrayType(NODE)),
])
# Pages whose nodes a worker holds as Python objects at a time.
PAGES_AT_ONCE = 64
# Ship the tree helper and this module with the UDF itself, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_NODE = pa.struct([("field", pa.string()), ("pos", pa.int32()),
                         ("idx", pa.int32()), ("value", pa.string())])
_ARROW_DOM = pa.struct([("hrefs", pa.list_(pa.string())), ("nodes", pa.list_(_ARROW_NODE))])


def _compile(profile: SiteProfile | None):
    if profile is None:
        return ()
    return tuple((f.name, html_tree.parse_path(f.path), f.attr, f.numbered)
                 for f in profile.fields)


def page_dom(html: Column, profile: SiteProfile | None, anchors: bool = True) -> Column:
    """``struct<hrefs array<string>, nodes array<struct<field,pos,idx,value>>>`` per page.

    A null body gives a null struct.
    """
    fields = _compile(profile)

    def parsed(bodies: pa.Array) -> pa.Array:
        out = []
        for body in bodies.to_pylist():
            if body is None:
                out.append(None)
                continue
            hrefs, rows = html_tree.page_nodes(body, fields, anchors)
            out.append({"hrefs": hrefs,
                        "nodes": [{"field": f, "pos": p, "idx": i, "value": v}
                                  for f, p, i, v in rows]})
        return pa.array(out, type=_ARROW_DOM)

    @F.arrow_udf(DOM)
    def parse(bodies: pa.Array) -> pa.Array:
        parts = [parsed(bodies.slice(at, PAGES_AT_ONCE)) for at in range(0, len(bodies), PAGES_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else parsed(bodies)

    # The parse is deterministic, but marking it otherwise keeps the optimizer
    # from copying it below a repartition, which would parse every page twice.
    return parse.asNondeterministic()(html)
