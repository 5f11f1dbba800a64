"""LLM corpus preprocessing: filtering, deduplication, tokenization and search.

The operators take DataFrames. `jobs` applies each of them to the tables in a data folder.
"""

from airtally.session import register_module_by_value

register_module_by_value(__name__)
