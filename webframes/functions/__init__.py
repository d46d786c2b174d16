"""Column expressions used by every job: URLs, links, HTML, stamps, bodies.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation (or the interpreted higher-order function path
for array logic) with no Python on the executors.
"""

from webframes.functions.urls import (
    clean_line, url_host, legacy_host, legacy_bucket, java_string_hash,
    is_web_url, link_scheme,
)
from webframes.functions.links import extract_links, resolve_reference, remove_dot_segments
from webframes.functions.html import (
    flatten, extract_title, meta_legacy, meta_literal, robots_allows, page_xml, xml_text,
)
from webframes.functions.stamps import parse_stamp, legacy_stamp
