-- Every event flagged by the three known types.
SELECT id, type,
       coalesce(type = 'pageview', false) AS is_pageview,
       coalesce(type = 'consent.asked', false) AS is_consent_asked,
       coalesce(type = 'consent.given', false) AS is_consent_given
FROM consent_events
