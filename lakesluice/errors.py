"""Exception for invalid job configuration."""


class JobRefused(ValueError):
    """Raised for invalid job settings, before any record is read or any file is written.

    ``reason`` is a short, stable error code for reports and alerts; the message is human-readable.
    """

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
