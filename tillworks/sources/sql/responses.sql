-- The provider's responses for a resource whose body is a JSON object.
SELECT *, {{json_object body}} AS answer FROM provider_responses WHERE resource = '$1' AND answer IS NOT NULL
