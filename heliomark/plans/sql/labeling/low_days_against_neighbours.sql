-- uses: label_by_peak_fraction, site_facts
WITH located AS (
    SELECT * FROM label_by_peak_fraction JOIN site_facts USING (site_id)
)
SELECT own.site_id, own.date, count(peer.site_id) AS n_peers, count(*) FILTER (peer.pv_labeled = '1') AS n_peers_high,
    n_peers >= 2 AND n_peers_high > n_peers / 2 AS suspect
FROM located AS own
LEFT JOIN located AS peer ON peer.postcode = own.postcode AND peer.date = own.date AND peer.site_id <> own.site_id
WHERE own.pv_labeled = '0'
GROUP BY own.site_id, own.date
