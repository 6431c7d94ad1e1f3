"""End-to-end datasets: silver, gold, dashboard results, quality and refresh jobs."""
