"""Jobs that match photos to readings and report on the results."""
