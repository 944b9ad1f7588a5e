SELECT r.request_id, epoch(r.as_of) - t.lookback_seconds AS cutoff
FROM run_requests r LEFT JOIN tracked_communities t ON t.community = r.community
