"""Command-line interface for corpus queries: ``python -m siltline.llm list`` and ``... run QUERY DATA_DIR``."""

from siltline.__main__ import main
from siltline.llm import queries
from siltline.plans import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
