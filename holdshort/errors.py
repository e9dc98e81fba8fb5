"""Error handling for data validation failures that must abort a job."""


class ValidationError(RuntimeError):
    """Raised when data validation fails, before any dependent output is published."""


def require(condition: bool, message: str) -> None:
    """Raise `ValidationError` unless the condition holds."""
    if not condition:
        raise ValidationError(message)
