-- uses: audit_cutoff_edges, audit_fx_timing, audit_refund_risks
-- uses: audit_identity_risks, audit_cancellation_risks, audit_discount_risks
WITH families (family, audits) AS (VALUES
    ('audit_cutoff_edges', ['version_at_cutoff', 'restore_at_cutoff', 'tail_promo_removal', 'tail_shipment_cancel']),
    ('audit_fx_timing', ['holiday_payment', 'before_fixing', 'line_straddles_fixing']),
    ('audit_refund_risks', ['multi_refund', 'refund_fx_drift', 'refund_over_cancel']),
    ('audit_identity_risks',
     ['deleted_group_root', 'guest_case_mismatch', 'duplicate_deletion', 'guest_matches_deleted']),
    ('audit_cancellation_risks',
     ['deleted_owner_cancelled', 'capture_on_cancelled', 'tail_fulfilment', 'fulfilled_but_cancelled']),
    ('audit_discount_risks', ['promo_shadowing', 'promo_below_threshold', 'promo_seq_tie', 'negative_lines'])
), found AS (
    FROM audit_cutoff_edges UNION ALL FROM audit_fx_timing UNION ALL FROM audit_refund_risks
    UNION ALL FROM audit_identity_risks UNION ALL FROM audit_cancellation_risks UNION ALL FROM audit_discount_risks
)
SELECT audit, family, count(hits) AS entity_count, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hit_count,
       count(hits) = 0 AS is_silent
FROM (SELECT family, unnest(audits) AS audit FROM families) LEFT JOIN found USING (audit)
GROUP BY ALL
