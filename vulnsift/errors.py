"""Exceptions that callers are expected to handle separately."""


class EmptyFeedError(RuntimeError):
    """Raised when a feed has no rows, since scores computed without it would understate the risk."""

    def __init__(self, *feeds: str):
        super().__init__(f"no rows from: {', '.join(feeds)}")
        self.feeds = feeds


class NotPublishedError(LookupError):
    """Raised when the requested data is missing or incomplete in a stored table."""
