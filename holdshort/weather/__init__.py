"""Parse station reports and enrich flights with the weather at their origin airport."""
