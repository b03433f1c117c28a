"""Column-level rules of the post stream: word counts, hashtag tokens and time conversion."""

from postflow.functions.sql import register_sql_functions
from postflow.functions.text import hashtag_tokens, word_count
from postflow.functions.time import epoch_seconds, event_time

__all__ = ["epoch_seconds", "event_time", "hashtag_tokens", "register_sql_functions", "word_count"]
