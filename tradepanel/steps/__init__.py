"""Individual steps of the treaty and tariff jobs, runnable on their own for inspection."""
