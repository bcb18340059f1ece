-- Patient id after a leading 'Patient/' in each observation's subject reference.
SELECT seq,
    CASE WHEN json_type(payload::JSON, '$.subject.reference') = 'VARCHAR' THEN payload->>'$.subject.reference' END AS reference,
    CASE WHEN json_type(payload::JSON, '$.subject.reference') = 'VARCHAR' AND starts_with(payload->>'$.subject.reference', 'Patient/')
         THEN substr(payload->>'$.subject.reference', 9) END AS patient_id
FROM lab_feed
WHERE resource_type = 'Observation' AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
