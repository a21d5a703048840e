"""Dashboard feeds: serialize rows to JSON requests, send them from executors and store delivery receipts."""
