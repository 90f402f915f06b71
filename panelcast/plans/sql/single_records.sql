-- uses: strict_bodies
SELECT call_id, 0 AS pos, body AS record FROM strict_bodies
