"""Reports and models that the event feed makes possible beyond the legacy marts."""
