"""Declared schemas of the input tables and of the records the jobs produce."""

from pyspark.sql import types as T

CRAWL_REQUESTS = T.StructType([
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("issue_id", T.LongType(), False),
    T.StructField("root_url", T.StringType(), False),
    T.StructField("page_limit", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
])

CRAWL_EXCLUSIONS = T.StructType([
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("prefix_text", T.StringType(), False),
])

FETCHED_PAGES = T.StructType([
    T.StructField("task_id", T.LongType(), False),
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("issue_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
    T.StructField("fetch_error", T.StringType(), True),
])

STAGE_EVENTS = T.StructType([
    T.StructField("event", T.StringType(), False),
    T.StructField("task_id", T.LongType(), False),
    T.StructField("ts_ns", T.LongType(), False),
])

SEEN_URLS = T.StructType([
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("added_at", T.TimestampType(), False),
])

LIMIT_CHANGES = T.StructType([
    T.StructField("crawl_id", T.LongType(), False),
    T.StructField("changed_at", T.TimestampType(), False),
    T.StructField("page_limit", T.LongType(), False),
])

RAW_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ])), False),
    T.StructField("body", T.BinaryType(), False),
])

RECIPE_EXAMPLES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("ingredients", T.ArrayType(T.StringType()), False),
    T.StructField("steps", T.ArrayType(T.StringType()), False),
    T.StructField("image_url", T.StringType(), True),
])

TABLES = {
    "crawl_requests": CRAWL_REQUESTS,
    "crawl_exclusions": CRAWL_EXCLUSIONS,
    "fetched_pages": FETCHED_PAGES,
    "stage_events": STAGE_EVENTS,
    "seen_urls": SEEN_URLS,
    "limit_changes": LIMIT_CHANGES,
    "raw_responses": RAW_RESPONSES,
    "recipe_examples": RECIPE_EXAMPLES,
}

INGREDIENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("amount", T.StringType()),
])

RECIPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("issue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ingredients", T.ArrayType(INGREDIENT)),
    T.StructField("steps", T.ArrayType(T.StringType())),
    T.StructField("image_url", T.StringType()),
])

RECIPE_COLUMNS = [f.name for f in RECIPE.fields]

# Stage events in pipeline order: t1 .. t7.
STAGES = [
    "load_automaton_queue_in",
    "load_automaton_start",
    "load_automaton_end",
    "parse_automaton_start",
    "parse_automaton_end",
    "store_automaton_start",
    "store_automaton_end",
]

CRAWL_URL = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
])

FRONTIER_URL = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PAGE_LINK = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("src_url", T.StringType()),
    T.StructField("url", T.StringType()),
])
