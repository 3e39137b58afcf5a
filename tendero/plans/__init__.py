"""Multi-step plans: document sections and XML, export runs, catalog feeds."""
