"""Reading the landed exports by header name and typing their text."""
