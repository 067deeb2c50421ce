"""Document quality classification, trained on human or machine ratings."""
