-- The distinct vectors of both catalogues as written, each with the version that its prefix claims.
SELECT vector, count(*) AS n_uses, if(vector LIKE 'CVSS:%', vector[6], '2') AS version
FROM (SELECT unnest([nvd_vectorstring, mitre_vectorstring]) AS vector FROM scoring_inputs)
GROUP BY vector
